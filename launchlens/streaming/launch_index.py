"""Maintain each product's launch date and window counts, handling late and out-of-order reviews.

A late review can move the launch date earlier, which shifts both windows. Each product row therefore stores daily
counts for the first 56 days and a single total for the rest. The launch date never moves later, so subsequent days
can't re-enter a window and the row size stays bounded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from launchlens.config import LAST_OUTCOME_DAY, PRODUCT_COL, LaunchRules
from launchlens.functions.numeric import aliased_columns
from launchlens.operators import curation, timeline
from launchlens.operators.joins import Lookup
from launchlens.sources.upsert_table import UpsertTable, replace_by_key
from launchlens.streaming.batches import start_foreach_batch

OUTPUT_COLUMNS = (
    PRODUCT_COL,
    "launch_date",
    "total_reviews",
    "reviews_28d",
    "future_reviews_28d",
    "eligible",
)
_TABLE_SCHEMA = (
    "parent_asin string, launch_date timestamp, total_reviews bigint, reviews_28d bigint,"
    " future_reviews_28d bigint, eligible boolean,"
    " days array<struct<epoch_day: int, reviews: bigint, first_millis: bigint>>"
)


def _table(spark: SparkSession, out_dir: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{out_dir}/launch_index",
        _TABLE_SCHEMA,
        replace_by_key(PRODUCT_COL),
        bucket_by=[PRODUCT_COL],
    )


def _compute_index_updates(
    batch: DataFrame, table: UpsertTable, rules: LaunchRules
) -> DataFrame:
    daily_counts = timeline.product_days(batch)
    if table.version() >= 0:
        existing = table.read(
            only=Lookup(batch.select(PRODUCT_COL).distinct(), PRODUCT_COL)
        )
        daily_counts = daily_counts.unionByName(
            existing.select(PRODUCT_COL, F.inline("days"))
        )
    merged = (
        timeline.with_day_from_launch(daily_counts)
        .groupBy(
            PRODUCT_COL,
            F.least("day_from_launch", F.lit(LAST_OUTCOME_DAY + 1)).alias(
                "day_from_launch"
            ),
        )
        .agg(
            *aliased_columns(
                epoch_day="min(epoch_day)",
                reviews="sum(reviews)",
                first_millis="min(first_millis)",
            )
        )
    )
    counts = timeline.launch_counts(
        merged,
        *aliased_columns(days="collect_list(struct(epoch_day, reviews, first_millis))"),
    )
    return counts.withColumn("eligible", curation.is_eligible(rules)).select(
        *OUTPUT_COLUMNS, "days"
    )


def start_launch_index(
    reviews: DataFrame,
    out_dir: str,
    rules: LaunchRules = LaunchRules(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts index rows for the products in each micro-batch of reviews."""
    table = _table(reviews.sparkSession, out_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, lambda: _compute_index_updates(batch, table, rules))

    return start_foreach_batch(
        reviews.select(PRODUCT_COL, "timestamp"), out_dir, process_batch, interval
    )


def read_launch_index(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the launch index as of the last committed batch."""
    return _table(spark, out_dir).read().select(*OUTPUT_COLUMNS)
