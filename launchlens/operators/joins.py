"""Skew-resistant joins for tables where a few keys hold a large share of the rows."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from launchlens.functions.numeric import aliased_columns
from launchlens.runtime import checkpoint

# A key is hot if it holds at least 1 / MAX_HOT_KEYS of the rows, which also bounds the number of hot keys.
MAX_HOT_KEYS = 100_000
# Maximum measured size for broadcasting the lookup rows that belong to hot keys.
MAX_HOT_ROW_BYTES = 32 * 1024**2
# Hot keys are salted into buckets (slices) sized so that this many fit in an average task.
SLICES_PER_TASK = 8
# Sample fraction for estimating key frequencies. The estimates affect the plan, not the result.
_PROBED_SHARE = 0.01
# Keys with fewer sampled rows than this are too small to cause skew, regardless of their share.
_MIN_PROBED_ROWS = 8
_BYTES_PER_FIELD = 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, prefix = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(prefix)


def _variable_bytes(field: StructField) -> list[Column]:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return [F.octet_length(field.name)]
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return [F.octet_length(F.to_json(field.name))]
    return []


def measure_size_bytes(frame: DataFrame) -> int:
    """Measure a DataFrame's size in bytes by scanning its rows instead of using the optimizer's estimate."""
    size_aggs = [
        F.sum(size) for field in frame.schema for size in _variable_bytes(field)
    ]
    row_count, *variable_sizes = frame.agg(F.count("*"), *size_aggs).collect()[0]
    return row_count * len(frame.columns) * _BYTES_PER_FIELD + sum(
        size or 0 for size in variable_sizes
    )


class Lookup:
    """A checkpointed lookup table with one row per key, for joining to tables with skewed keys.

    If its measured size is within the session's broadcast threshold, the table is broadcast and the other side
    is not shuffled. Otherwise a salted shuffle join splits each hot key into buckets and replicates its lookup
    row to each of them. ``max_broadcast_bytes`` overrides the session's threshold.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: str | Sequence[str],
        max_broadcast_bytes: int | None = None,
    ):
        self.table = checkpoint(table)
        self.keys = [keys] if isinstance(keys, str) else list(keys)
        size_bytes = measure_size_bytes(self.table)
        threshold = get_broadcast_threshold(table.sparkSession)
        self.fits_broadcast = size_bytes <= (
            threshold if max_broadcast_bytes is None else max_broadcast_bytes
        )
        self._tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # If the average partition fits the threshold, use a shuffle hash join to avoid sorting the other side.
        self._shuffled_join = (
            "shuffle_hash" if size_bytes <= threshold * self._tasks else "merge"
        )

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``rows`` on the left; ``how`` is inner, left, semi or anti."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"A lookup can't be joined as {how!r}.")
        if self.fits_broadcast:
            return rows.join(F.broadcast(self.table), self.keys, how)
        return self._sliced_join(
            rows, checkpoint(self._hot_keys(rows).filter("_slices > 1")), how
        )

    def join_where(self, rows: DataFrame, condition: Column) -> DataFrame:
        """Inner join with ``rows`` and filter by a condition on the lookup table's columns.

        Most of a best-seller's rows fail the condition, so hot keys are filtered before the shuffle.
        """
        if self.fits_broadcast:
            return self.join(rows).filter(condition)
        hot_keys = checkpoint(self._hot_keys(rows))
        hot_lookup = Lookup(
            self._with_slices(self.table, hot_keys).filter("_slices IS NOT NULL"),
            self.keys,
            MAX_HOT_ROW_BYTES,
        )
        if hot_lookup.fits_broadcast:
            rows = (
                hot_lookup.join(rows, "left")
                .filter(F.col("_slices").isNull() | condition)
                .select(*rows.columns)
            )
        return self._sliced_join(rows, hot_keys, "inner").filter(condition)

    def narrowed_to(self, rows: DataFrame) -> "Lookup":
        """Prune a large lookup to the keys in ``rows`` if they can be broadcast, to avoid shuffling the table."""
        if self.fits_broadcast:
            return self
        batch_keys = Lookup(rows.select(*self.keys).distinct(), self.keys)
        return (
            Lookup(batch_keys.join(self.table, "semi"), self.keys)
            if batch_keys.fits_broadcast
            else self
        )

    def _key_hash(self) -> Column:
        return F.xxhash64(
            *(F.col(key).try_cast(self.table.schema[key].dataType) for key in self.keys)
        )

    def _hot_keys(self, rows: DataFrame) -> DataFrame:
        """Return each hot key's hash and salt bucket count: at most ``MAX_HOT_KEYS`` rows, fixed at 12 bytes each."""
        key_counts = (
            rows.sample(_PROBED_SHARE, seed=0)
            .groupBy(self._key_hash().alias("_key_hash"))
            .count()
        )
        key_shares = key_counts.withColumn(
            "share", F.col("count") / key_counts.agg(F.sum("count")).scalar()
        )
        num_buckets = F.ceil(F.col("share") * self._tasks * SLICES_PER_TASK).cast("int")
        is_hot = (F.col("share") >= 1 / MAX_HOT_KEYS) & (
            F.col("count") >= _MIN_PROBED_ROWS
        )
        return key_shares.filter(is_hot).select(
            "_key_hash", num_buckets.alias("_slices")
        )

    def _with_slices(self, rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
        """Add ``_slices``, the salt bucket count for each row's key; null unless the key is hot."""
        hashed = rows.withColumn("_key_hash", self._key_hash())
        return hashed.join(F.broadcast(hot_keys), "_key_hash", "left").drop("_key_hash")

    def _sliced_join(self, rows: DataFrame, hot_keys: DataFrame, how: str) -> DataFrame:
        num_buckets = F.coalesce("_slices", F.lit(1))
        # The timestamp spreads a key's reviews across buckets, and the partition ID spreads exact duplicates.
        # Unlike a random salt, both are stable across task retries.
        salt = F.hash(F.spark_partition_id(), *({"timestamp"} & set(rows.columns)))
        salted = self._with_slices(rows, hot_keys).withColumn(
            "_slice", F.pmod(salt, num_buckets)
        )
        replicated = self._with_slices(self.table, hot_keys).withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        joined = salted.join(
            replicated.drop("_slices").hint(self._shuffled_join),
            [*self.keys, "_slice"],
            how,
        )
        return joined.drop("_slice", "_slices")


def key_presence(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count each key's rows in both tables as ``left_rows`` and ``right_rows``; 0 where the key is absent.

    One aggregation gives the intersection, both set differences and match rates without the risk of join skew.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    return tagged_keys.groupBy(key).agg(
        *aliased_columns(
            left_rows="count_if(is_left)", right_rows="count_if(NOT is_left)"
        )
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Deduplicate to the highest-version row per key. Partial aggregation reduces duplicates before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), version_col).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*rows.columns)
