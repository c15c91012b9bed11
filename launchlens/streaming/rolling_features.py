"""Maintain rolling 28-day review features for every product and window start date.

Streaming state is used only to deduplicate reviews. Each batch writes per-window deltas for its new reviews,
and the table sums those deltas, so no batch has to read or rewrite earlier windows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from launchlens.config import EARLY_DAYS, PRODUCT_COL, REVIEW_KEY
from launchlens.functions.epoch import utc_date
from launchlens.functions.numeric import aliased_columns, nan_to_null
from launchlens.runtime import session_settings
from launchlens.sources.upsert_table import VERSION_COLUMN, UpsertTable
from launchlens.streaming.batches import start_foreach_batch

# Deliveries that match on these columns are the same review, even if its votes or text have changed.
DEDUP_KEYS = (PRODUCT_COL, *REVIEW_KEY, "rating", "verified_purchase")

_AGG_EXPRESSIONS = {
    "review_count": "count(*)",
    "rated": "count(rating)",
    "rating_sum": "sum(rating)",
    "low_stars": "count_if(rating <= 2)",
    "verified": "count_if(verified_purchase)",
}
_TABLE_SCHEMA = (
    "parent_asin string, window_start date, review_count bigint, rated bigint, rating_sum double,"
    " low_stars bigint, verified bigint"
)
# Reviews can arrive arbitrarily late, so state is never evicted. RocksDB keeps it on disk instead of the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _sum_by_window(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(PRODUCT_COL, "window_start").agg(
        *(F.sum(name).alias(name) for name in _AGG_EXPRESSIONS)
    )


def _table(spark: SparkSession, out_dir: str) -> UpsertTable:
    def merge_deltas(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return _sum_by_window(snapshot.unionByName(changes.drop(VERSION_COLUMN)))

    return UpsertTable(
        spark, f"{out_dir}/rolling_features", _TABLE_SCHEMA, merge_deltas
    )


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate the stream, emitting each review only in the batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a review to one task, while ``groupBy`` pre-aggregates them.
    In a streaming query, ``current_timestamp`` is fixed per batch, including on replay.
    """
    timestamped = deliveries.withColumns(
        {"rating": nan_to_null("rating"), "batch_time": F.current_timestamp()}
    )
    deduplicated = timestamped.groupBy(*DEDUP_KEYS).agg(
        *aliased_columns(is_new="min(batch_time) = max(batch_time)")
    )
    return deduplicated.filter("is_new").select(*DEDUP_KEYS)


def compute_window_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews by product and rolling window, pre-aggregating by day before exploding to 28 windows."""
    daily_totals = reviews.groupBy(PRODUCT_COL, utc_date("timestamp").alias("day")).agg(
        *aliased_columns(**_AGG_EXPRESSIONS)
    )
    windows = daily_totals.withColumn(
        "days_in", F.explode(F.sequence(F.lit(0), F.lit(EARLY_DAYS - 1)))
    )
    return _sum_by_window(
        windows.withColumn("window_start", F.date_sub("day", "days_in"))
    )


def start_rolling_features(
    deliveries: DataFrame, out_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates deliveries and adds new reviews to their rolling windows."""
    spark = deliveries.sparkSession
    table = _table(spark, out_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= table.version():
            # The batch is already in the table, but Spark only commits streaming state if it is fully consumed.
            batch.write.format("noop").mode("overwrite").save()
        table.commit(batch_id, lambda: compute_window_totals(batch))

    with session_settings(spark, _ROCKSDB_STATE_CONFIG):
        return start_foreach_batch(
            _deduplicate_deliveries(deliveries), out_dir, process_batch, interval
        )


def read_rolling_features(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return one row per product and non-empty window, as of the last committed batch."""
    features = aliased_columns(
        window_end=f"date_add(window_start, {EARLY_DAYS - 1})",
        review_count="review_count",
        avg_rating="try_divide(rating_sum, rated)",
        low_star_share="low_stars / review_count",
        verified_rate="verified / review_count",
    )
    return _table(spark, out_dir).read().select(PRODUCT_COL, "window_start", *features)
