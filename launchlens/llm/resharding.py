"""Change the number or size of a table's shards with minimal data movement.

A shard is a list of Parquet files recorded in a manifest; without a manifest, each file is a shard. A minimum-cost flow
determines how many bytes each old shard sends to each new one, and blocks of consecutive rows are chosen to match. Only
shards with outgoing rows are read and rewritten. All other files stay in place and are referenced by the new manifest.
"""

import heapq
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from launchlens.llm.shard_transfers import Transfer, equal_capacities, plan_transfers
from launchlens.operators.joins import Lookup
from launchlens.runtime import checkpoint
from launchlens.sources import files

ROW_OVERHEAD_BYTES = 16
BLOCKS_PER_TRANSFER = 64
# Manifests and routes scale with the number of files and shards, not rows; routes take under 10 KB per transfer.
# Up to this size they are broadcast regardless of the session's threshold, to avoid shuffling every text.
MAX_PLAN_BYTES = 64 * 1024**2


class ShardFile(NamedTuple):
    """A manifest entry: a file holding the rows of ``shard`` starting at ``first_slot``."""

    path: str
    shard: int
    first_slot: int


def document_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 if null) plus a fixed per-row overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )


def _row_counts(df: DataFrame) -> list[tuple[str, int]]:
    """Return the path and row count of each non-empty file, sorted by path."""
    return sorted(
        df.groupBy(df.metadataColumn("_metadata")["file_path"]).count().collect()
    )


def _read_layout(
    spark: SparkSession, table_dir: str
) -> tuple[StructType, list[ShardFile]]:
    if files.exists(spark, f"{table_dir}/manifest"):
        entries = spark.read.parquet(f"{table_dir}/manifest").collect()
        return spark.read.parquet(f"{table_dir}/columns").schema, [
            ShardFile(*row) for row in entries
        ]
    df = spark.read.option("recursiveFileLookup", True).parquet(table_dir)
    entries = [
        ShardFile(path, shard, 0) for shard, (path, _) in enumerate(_row_counts(df))
    ]
    depth = urlsplit(files.qualify_path(spark, table_dir)).path.count("/")
    if any(
        "=" in name
        for file in entries
        for name in urlsplit(file.path).path.split("/")[depth + 1 : -1]
    ):
        raise ValueError(
            f"The files in {table_dir} lack their partition columns; reshard one partition at a time."
        )
    return df.schema, entries


def _build_manifest(spark: SparkSession, entries: Sequence[ShardFile]) -> DataFrame:
    return spark.createDataFrame(entries, "path string, shard int, first_slot long")


def _read_rows_with_slots(
    spark: SparkSession, schema: StructType, entries: Sequence[ShardFile], value: Column
) -> DataFrame:
    """Read the given files and return each row's ``shard``, ``slot`` and the result of the ``value`` expression."""
    df = spark.read.schema(schema).parquet(
        *(files.escape_glob(unquote(file.path)) for file in entries)
    )
    metadata = df.metadataColumn("_metadata")
    indexed_df = df.select(
        metadata["file_path"].alias("path"),
        metadata["row_index"].alias("place"),
        value.alias("value"),
    )
    joined_df = Lookup(_build_manifest(spark, entries), "path", MAX_PLAN_BYTES).join(
        indexed_df
    )
    return joined_df.selectExpr("shard", "first_slot + place AS slot", "value")


def _assign_blocks(blocks: pa.Table, transfers: pa.Table) -> pa.Table:
    """Greedily assign one source shard's blocks, largest first, to the transfer with the largest remaining quota."""
    quota_heap = [
        (-transfer["size"], transfer["target"]) for transfer in transfers.to_pylist()
    ]
    heapq.heapify(quota_heap)
    blocks = blocks.sort_by([("size", "descending"), ("start", "ascending")])
    targets = []
    for size in blocks["size"].to_pylist():
        neg_remaining, target = quota_heap[0]
        heapq.heapreplace(quota_heap, (neg_remaining + size, target))
        targets.append(target)
    return blocks.select(["shard", "stretch", "start"]).append_column(
        "target", pa.array(targets, pa.int32())
    )


def _source_shard_stats(row_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return each source shard's total ``rows`` and ``bytes``, and the number of splits (``cuts``) to make by each."""
    split_counts = quotas.groupBy(F.col("source").alias("shard")).agg(
        (F.count("*") * BLOCKS_PER_TRANSFER).alias("cuts")
    )
    return (
        row_sizes.groupBy("shard")
        .agg(F.count("*").alias("rows"), F.sum("value").alias("bytes"))
        .join(split_counts, "shard")
    )


def _assign_segments(df: DataFrame, shard_stats: Lookup) -> DataFrame:
    """Add each row's segment id (``stretch``). Segments grow along the shard, so small ones can fine-tune transfers."""
    return shard_stats.join(df).withColumn(
        "stretch", F.expr("int(cuts * sqrt(slot / rows))")
    )


def _split_into_blocks(row_sizes: DataFrame) -> DataFrame:
    """Split segments further by the shard's cumulative byte count, so that no multi-row block is oversized.

    The cumulative sum is computed within each segment and across segment totals, so no task has to sort a whole shard.
    """

    def sum_preceding_bytes(order_col: str, *partition_cols: str) -> Column:
        return F.sum("value").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("value")

    segment_sizes = row_sizes.groupBy("shard", "stretch").agg(
        F.sum("value").alias("value")
    )
    segment_offsets = segment_sizes.select(
        "shard", "stretch", sum_preceding_bytes("stretch", "shard").alias("offset")
    )
    row_offset = F.col("offset") + sum_preceding_bytes("slot", "shard", "stretch")
    cumulative_df = row_sizes.join(segment_offsets, ["shard", "stretch"]).withColumn(
        "before", row_offset
    )
    # Bucket each row by its byte midpoint, which separates a large row from the small rows on both sides.
    bucket = F.expr("int(cuts * sqrt((before + value / 2) / bytes))").alias("part")
    return cumulative_df.groupBy("shard", "stretch", bucket).agg(
        F.min("slot").alias("start"), F.sum("value").alias("size")
    )


def _plan_routes(blocks: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return one row per segment, with a sorted ``blocks`` array of each block's ``start`` slot and ``target`` shard."""
    cogrouped = blocks.groupBy("shard").cogroup(quotas.groupBy("source"))
    assignments = cogrouped.applyInArrow(
        _assign_blocks, "shard int, stretch int, start long, target int"
    )
    sorted_blocks = F.sort_array(F.collect_list(F.struct("start", "target")))
    return assignments.groupBy("shard", "stretch").agg(sorted_blocks.alias("blocks"))


def _write_shards(
    df: DataFrame, routes: DataFrame, schema: StructType, output_dir: str
) -> list[tuple[str, int, int]]:
    """Write the rows partitioned by target shard, and return each file's path, shard and row count."""
    partition_col = "shard"
    while partition_col in map(str.lower, schema.names):
        partition_col = f"new_{partition_col}"
    target = F.expr(
        "element_at(filter(blocks, block -> block.start <= slot), -1).target"
    )
    routed_df = (
        Lookup(routes, ["shard", "stretch"], MAX_PLAN_BYTES)
        .join(df)
        .withColumn("target", target)
    )
    sorted_df = routed_df.sortWithinPartitions("target", "shard", "slot")
    sorted_df.select("value.*", F.col("target").alias(partition_col)).write.partitionBy(
        partition_col
    ).parquet(output_dir)
    row_counts = _row_counts(df.sparkSession.read.schema(schema).parquet(output_dir))
    return [
        (path, int(path.split("/")[-2].removeprefix(f"{partition_col}=")), count)
        for path, count in row_counts
    ]


def reshard(
    spark: SparkSession,
    source: str,
    target: str,
    shards: int | Sequence[int],
    size: Column | None = None,
    zones: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Reshard the Parquet table or previous ``reshard`` output at ``source`` into the unused directory ``target``.

    ``shards`` is either a number of equal-sized shards or each shard's capacity in bytes, met to within a few rows.
    ``size`` computes a row's size in bytes and defaults to ``document_size``. If ``zones`` maps shards to zones,
    transfers within a zone are preferred. Returns the planned transfers. The source is never modified and must be
    retained, because the new manifest references the source files that were not rewritten.

    Rows are identified by position, so nulls, duplicate rows and identical texts get no special handling, and
    duplicates may land in different shards. A text is never split, even if it exceeds its shard's capacity. All columns
    are preserved regardless of name. Ties go to the lower shard id, and an empty table produces an empty manifest.
    """
    schema, old_files = _read_layout(spark, source)
    size = F.greatest(
        (document_size() if size is None else size).cast("long"), F.lit(1)
    )
    row_sizes = checkpoint(_read_rows_with_slots(spark, schema, old_files, size))
    shard_totals = (
        row_sizes.groupBy("shard").agg(F.sum("value"), F.count("*")).collect()
    )
    shard_sizes = {shard: total for shard, total, _ in shard_totals}
    capacities = (
        equal_capacities(sum(shard_sizes.values()), shards)
        if isinstance(shards, int)
        else shards
    )
    transfers = plan_transfers(shard_sizes, capacities, zones)

    shards_to_rewrite = {
        transfer.source for transfer in transfers if transfer.source != transfer.target
    }
    rewrite_transfers = [
        transfer for transfer in transfers if transfer.source in shards_to_rewrite
    ]
    quotas = spark.createDataFrame(
        rewrite_transfers, "source int, target int, size long"
    )
    shard_stats = Lookup(
        _source_shard_stats(row_sizes, quotas), "shard", MAX_PLAN_BYTES
    )
    routes = _plan_routes(
        _split_into_blocks(_assign_segments(row_sizes, shard_stats)), quotas
    )
    rewrite_df = _read_rows_with_slots(
        spark,
        schema,
        [file for file in old_files if file.shard in shards_to_rewrite],
        F.struct("*"),
    )
    entries = [file for file in old_files if file.shard not in shards_to_rewrite]
    next_slot = Counter(
        {
            shard: count
            for shard, _, count in shard_totals
            if shard not in shards_to_rewrite
        }
    )
    for path, shard, count in _write_shards(
        _assign_segments(rewrite_df, shard_stats), routes, schema, f"{target}/data"
    ):
        entries.append(ShardFile(path, shard, next_slot[shard]))
        next_slot[shard] += count
    rewrite_df.select("value.*").limit(0).write.parquet(f"{target}/columns")
    # Write the manifest last as the commit marker: the directory is not a valid layout until it exists.
    _build_manifest(spark, entries).coalesce(1).write.parquet(f"{target}/manifest")
    return transfers


def read_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read rows with their ``shard`` and ``slot`` (contiguous from 0 per shard), replacing columns with those names."""
    schema, entries = _read_layout(spark, table_dir)
    data_cols = [
        F.col("value")[name].alias(name)
        for name in schema.names
        if name.lower() not in ("shard", "slot")
    ]
    return _read_rows_with_slots(spark, schema, entries, F.struct("*")).select(
        *data_cols, "shard", "slot"
    )
