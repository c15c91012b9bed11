"""Upsert newly delivered reviews into the stored reviews, and incrementally refresh the product index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import PRODUCT_COL, REVIEW_KEY, LaunchRules
from launchlens.functions.numeric import aliased_columns
from launchlens.operators import curation, timeline
from launchlens.operators.joins import Lookup
from launchlens.runtime import checkpoint
from launchlens.sources import schemas

UNTOUCHED = "untouched"
UPDATED = "updated"
INSERTED = "inserted"
_COUNTS = (PRODUCT_COL, "launch_date", "reviews_28d", "future_reviews_28d")


def reviews_to_merged_rows(reviews: DataFrame) -> DataFrame:
    """Convert crawled reviews to the merged table's schema."""
    return reviews.select(
        *schemas.REVIEWS.names,
        *aliased_columns(delivery_id="bigint(NULL)", status=F.lit(UNTOUCHED))
    )


def deliveries_to_merged_rows(deliveries: DataFrame) -> DataFrame:
    """Convert deliveries to the merged table's schema. They count as inserts until they match a crawled row."""
    return deliveries.select(
        *schemas.REVIEWS.names, "delivery_id", F.lit(INSERTED).alias("status")
    )


def merge_deliveries(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert deliveries: a review's latest delivery replaces all its stored rows, or is inserted.

    Merged rows keep their delivery_id, so an older delivery can't overwrite them later. The merge is therefore
    idempotent and independent of delivery order and batching.
    """
    crawled = stored.filter(F.col("status") == UNTOUCHED)
    candidates = stored.filter(F.col("status") != UNTOUCHED).union(
        delivered.select(*stored.columns)
    )
    candidate_keys = Lookup(candidates.select(*REVIEW_KEY).distinct(), REVIEW_KEY)
    # Few deliveries replace a crawled row. Match on keys only, so that the crawled review text is never
    # shuffled as long as the matched keys can be broadcast.
    matched_keys = Lookup(
        candidate_keys.join(crawled.select(*REVIEW_KEY), "semi").distinct(), REVIEW_KEY
    )

    update_markers = matched_keys.table.withColumn("status", F.lit(UPDATED))
    payload = F.struct(*stored.drop(*REVIEW_KEY, "status").columns)
    status = F.when(F.bool_or(F.col("status") == UPDATED), UPDATED).otherwise(INSERTED)
    latest = (
        candidates.unionByName(update_markers, allowMissingColumns=True)
        .groupBy(*REVIEW_KEY)
        .agg(*aliased_columns(winner=F.max_by(payload, "delivery_id"), status=status))
        .select(*REVIEW_KEY, "winner.*", "status")
    )
    return (
        matched_keys.join(crawled, "anti").unionByName(latest).select(*stored.columns)
    )


def delivery_log(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery_id for each combination of product and review key."""
    return deliveries.groupBy(PRODUCT_COL, *REVIEW_KEY).agg(
        F.max("delivery_id").alias("delivery_id")
    )


def refresh_index(
    index: DataFrame,
    reviews: DataFrame,
    log: DataFrame,
    new_deliveries: DataFrame,
    rules: LaunchRules = LaunchRules(),
) -> DataFrame:
    """Incrementally update ``index`` to reflect ``reviews`` merged with all the deliveries in ``log``.

    ``index`` must be up to date except for ``new_deliveries``. Counts are recomputed only for affected products.
    Curation flags are recomputed for all products, since a later dataset end can make a product observable.
    """
    reviews = reviews.select(PRODUCT_COL, *REVIEW_KEY)
    # A delivery can reassign a review to another product, which affects every product the review has belonged to.
    new_keys = Lookup(new_deliveries.select(*REVIEW_KEY).distinct(), REVIEW_KEY)
    matched_reviews = new_keys.join(
        reviews.unionByName(log.drop("delivery_id")), "semi"
    )
    affected = Lookup(matched_reviews.select(PRODUCT_COL).distinct(), PRODUCT_COL)

    latest = Lookup(
        log.groupBy(*REVIEW_KEY).agg(
            F.max_by(PRODUCT_COL, "delivery_id").alias("winner")
        ),
        REVIEW_KEY,
    )
    unchanged_reviews = latest.join(checkpoint(affected.join(reviews, "semi")), "anti")
    merged = unchanged_reviews.unionByName(
        affected.join(latest.table.withColumnRenamed("winner", PRODUCT_COL), "semi")
    )
    launches = (
        affected.join(index, "anti")
        .select(*_COUNTS)
        .union(timeline.product_launches(merged).select(*_COUNTS))
    )
    # An updated review keeps its timestamp, so dataset_end never decreases.
    dataset_end = F.greatest(
        index.agg(F.max("dataset_end")).scalar(), timeline.dataset_end(new_deliveries)
    )
    return curation.with_curation_flags(launches, dataset_end, rules).select(
        *curation.INDEX_COLUMNS
    )


def _comparison_struct() -> Column:
    return F.struct(
        *(
            name
            for name in curation.INDEX_COLUMNS
            if name not in (PRODUCT_COL, "dataset_end")
        )
    )


def with_change_status(index: DataFrame, previous_index: DataFrame) -> DataFrame:
    """Mark each product as 'new', 'changed' or 'same' relative to the previous index, ignoring dataset_end."""
    before = F.col("_before")
    change = (
        F.when(before.isNull(), "new")
        .when(before.eqNullSafe(_comparison_struct()), "same")
        .otherwise("changed")
    )
    joined = index.join(
        previous_index.select(PRODUCT_COL, _comparison_struct().alias("_before")),
        PRODUCT_COL,
        "left",
    )
    return joined.select(*index.columns, change.alias("change"))


def index_upserts(
    index: DataFrame, previous_index: DataFrame, new_deliveries: DataFrame
) -> DataFrame:
    """Return the upserts that turn ``previous_index`` into ``index``. Deleted products get a tombstone row of nulls.

    Products in ``new_deliveries`` are always included, so that a later dataset_end is persisted.
    """
    joined = index.join(
        previous_index.select(PRODUCT_COL, _comparison_struct().alias("_before")),
        PRODUCT_COL,
        "full",
    )
    delivered_products = new_deliveries.select(
        PRODUCT_COL, F.lit(True).alias("_delivered")
    ).distinct()
    needs_upsert = F.col("_delivered") | ~F.col("_before").eqNullSafe(
        _comparison_struct()
    )
    return (
        joined.join(delivered_products, PRODUCT_COL, "left")
        .filter(needs_upsert)
        .select(*index.columns)
    )
