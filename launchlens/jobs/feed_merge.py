"""Incrementally update the stored reviews and product index from the review feed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.config import PRODUCT_COL, LaunchRules
from launchlens.operators import curation, feed
from launchlens.runtime import checkpoint
from launchlens.sources.upsert_table import VERSION_COLUMN, UpsertTable, replace_by_key

INDEX_SCHEMA = (
    "parent_asin string, launch_date timestamp, launch_year int, reviews_28d bigint, future_reviews_28d bigint,"
    " dataset_end timestamp, observable_55d boolean, eligible boolean, keep_product boolean,"
    " traction_flag int, low_traction_flag int"
)
_LOG_SCHEMA = "parent_asin string, user_id string, asin string, timestamp bigint, delivery_id bigint"


def review_store(reviews: DataFrame, store_dir: str) -> UpsertTable:
    """Return the merged review table, with ``reviews`` as its base. The base isn't copied until compaction."""
    base_df = feed.reviews_to_merged_rows(reviews)
    return UpsertTable(
        reviews.sparkSession, store_dir, base_df.schema, feed.merge_deliveries, base_df
    )


def split_delivery_batches(deliveries: DataFrame, max_batches: int) -> list[DataFrame]:
    """Split the whole backlog into batches of consecutive delivery id ranges, oldest first."""
    min_id, max_id = deliveries.agg(
        F.min("delivery_id"), F.max("delivery_id")
    ).collect()[0]
    if min_id is None:
        return []
    range_size = (max_id - min_id) // max_batches + 1
    id_ranges = [
        (start, min(start + range_size - 1, max_id))
        for start in range(min_id, max_id + 1, range_size)
    ]
    return [
        deliveries.filter(F.col("delivery_id").between(*id_range))
        for id_range in id_ranges
    ]


def apply_deliveries(store: UpsertTable, deliveries: DataFrame) -> None:
    """Commit a batch of deliveries. Idempotent, so an interrupted batch can safely be retried."""
    store.commit(
        store.version() + 1, lambda: feed.deliveries_to_merged_rows(deliveries)
    )


def _index_store(spark: SparkSession, store_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{store_dir}/product_index", INDEX_SCHEMA, replace_by_key(PRODUCT_COL)
    )


def _log_store(spark: SparkSession, store_dir: str) -> UpsertTable:
    def merge(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return feed.delivery_log(snapshot.unionByName(changes.drop(VERSION_COLUMN)))

    return UpsertTable(spark, f"{store_dir}/delivery_log", _LOG_SCHEMA, merge)


def read_stored_index(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the index as of the last completed refresh.

    Each stored row has the dataset_end of its last upsert, so the column is replaced with its overall maximum.
    """
    index_df = _index_store(spark, store_dir).read().filter("launch_date IS NOT NULL")
    return index_df.withColumn(
        "dataset_end", index_df.agg(F.max("dataset_end")).scalar()
    )


def refresh_stored_index(
    reviews: DataFrame,
    deliveries: DataFrame,
    store_dir: str,
    rules: LaunchRules = LaunchRules(),
) -> DataFrame:
    """Upsert the deliveries' changes into the index in ``store_dir`` and return it with each row's change status.

    The first call initialises the index from ``reviews``. The keys of all deliveries are logged in the same
    directory, so successive feeds may be disjoint, overlap or arrive out of order. If a refresh is interrupted
    after logging its feed, the next refresh completes it.
    """
    spark = reviews.sparkSession
    index_store = _index_store(spark, store_dir)
    log_store = _log_store(spark, store_dir)
    index_store.replace(0, lambda: curation.product_index(reviews, rules))
    index_version = index_store.version()
    next_version = max(index_version, log_store.version()) + 1
    log_store.commit(next_version, lambda: feed.delivery_log(deliveries))

    pending_deliveries = reduce(
        DataFrame.union,
        map(log_store.changes, range(index_version + 1, next_version + 1)),
    )
    previous_index = checkpoint(read_stored_index(spark, store_dir))
    refreshed_index = feed.refresh_index(
        previous_index, reviews, log_store.read(), pending_deliveries, rules
    )
    index_store.commit(
        next_version,
        lambda: feed.index_upserts(refreshed_index, previous_index, pending_deliveries),
    )
    return feed.with_change_status(read_stored_index(spark, store_dir), previous_index)
