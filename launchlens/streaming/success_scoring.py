"""Score new launches with a saved model, and rescore them whenever their reviews change.

A redelivery can update a review or move it to another product, and a late review can shift the launch date, so
features are not additive. The job stores scored reviews without their text and uses that table to recompute the
products affected by each batch. A second copy, bucketed by review key instead of product, is used to look up earlier
deliveries of a batch's reviews, so a small batch reads a few buckets of each table rather than the full history.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from launchlens.config import PRODUCT_COL, REVIEW_KEY, LaunchRules
from launchlens.models.feature_sets import NO_HELPFUL
from launchlens.models.logistic import LogisticModel, train_logistic
from launchlens.operators import curation, launch_features, timeline
from launchlens.operators.joins import Lookup, latest_per_key
from launchlens.operators.sentiment import SentimentScorer
from launchlens.runtime import checkpoint
from launchlens.sources.upsert_table import UpsertTable, replace_by_key
from launchlens.streaming.batches import start_foreach_batch

OUTPUT_COLUMNS = (
    PRODUCT_COL,
    "launch_date",
    "reviews_28d",
    "avg_rating_28d",
    "sentiment_mean_28d",
    "score",
)
_SCORES_SCHEMA = (
    "parent_asin string, launch_date timestamp, reviews_28d bigint, avg_rating_28d double,"
    " sentiment_mean_28d double, score double"
)
_BASE_REVIEW_COLUMNS = (
    PRODUCT_COL,
    *REVIEW_KEY,
    "delivery_id",
    "rating",
    "helpful_vote",
    "verified_purchase",
)
_REVIEW_COLUMNS = (*_BASE_REVIEW_COLUMNS, "sentiment")
# `current` is set to false when the review moves to another product.
_REVIEWS_SCHEMA = (
    "parent_asin string, user_id string, asin string, timestamp bigint, delivery_id bigint, rating double,"
    " helpful_vote bigint, verified_purchase boolean, sentiment double, current boolean"
)


def _score_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{out_dir}/launch_scores", _SCORES_SCHEMA, replace_by_key(PRODUCT_COL)
    )


def _compute_review_updates(
    batch: DataFrame, latest_table: UpsertTable, scorer: SentimentScorer
) -> DataFrame:
    """Return the latest delivery of each review in the batch, plus a tombstone for its old product if it moved."""
    scored = scorer.score_reviews(batch).select(*_REVIEW_COLUMNS)
    incoming = Lookup(latest_per_key(scored, REVIEW_KEY, "delivery_id"), REVIEW_KEY)
    existing = latest_table.read(only=incoming).select(*_REVIEW_COLUMNS)
    # A review has at most two rows here: one from the batch and one from the table.
    latest_first = Window.partitionBy(*REVIEW_KEY).orderBy(F.desc("delivery_id"))
    flags = {
        "current": F.row_number().over(latest_first) == 1,
        "moved": F.first(PRODUCT_COL).over(latest_first) != F.col(PRODUCT_COL),
    }
    return (
        incoming.table.union(existing)
        .withColumns(flags)
        .filter("current OR moved")
        .drop("moved")
    )


def _compute_score_updates(
    affected_products: Lookup,
    review_table: UpsertTable,
    model: LogisticModel,
    rules: LaunchRules,
) -> DataFrame:
    """Return a score row for each affected product. Ineligible products get nulls, which retract any prior score."""
    reviews = checkpoint(review_table.read(only=affected_products).filter("current"))
    features = launch_features.all_features(
        timeline.join_launches(reviews, timeline.launch_dates(reviews))
    )
    scored = model.score(features.filter(curation.is_eligible(rules)))
    return affected_products.table.join(
        scored.select(*OUTPUT_COLUMNS), PRODUCT_COL, "left"
    )


def save_scoring_model(
    reviews: DataFrame,
    scorer: SentimentScorer,
    model_dir: str,
    rules: LaunchRules = LaunchRules(),
) -> None:
    """Train and save the recommended model from raw reviews, for use when no batch run has produced one."""
    products = checkpoint(launch_features.labelled_products(reviews, scorer, rules))
    train_logistic(products, NO_HELPFUL).save(reviews.sparkSession, model_dir)


def start_success_scoring(
    deliveries: DataFrame,
    known_products: DataFrame,
    scorer: SentimentScorer,
    model_dir: str,
    out_dir: str,
    rules: LaunchRules = LaunchRules(),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts scores for the products affected by each batch, excluding ``known_products``."""
    spark = deliveries.sparkSession
    model = LogisticModel.load(spark, model_dir)
    known_lookup = Lookup(known_products.select(PRODUCT_COL).distinct(), PRODUCT_COL)
    merge_by_product = replace_by_key(PRODUCT_COL, *REVIEW_KEY)
    merge_by_review = replace_by_key(*REVIEW_KEY)
    review_table = UpsertTable(
        spark,
        f"{out_dir}/scored_reviews",
        _REVIEWS_SCHEMA,
        merge_by_product,
        bucket_by=[PRODUCT_COL],
    )
    latest_table = UpsertTable(
        spark,
        f"{out_dir}/newest_deliveries",
        _REVIEWS_SCHEMA,
        merge_by_review,
        bucket_by=REVIEW_KEY,
    )
    score_table = _score_table(spark, out_dir)

    def rescore(batch_id: int) -> DataFrame:
        changed_products = review_table.changes(batch_id).select(PRODUCT_COL).distinct()
        affected_products = known_lookup.narrowed_to(changed_products).join(
            changed_products, "anti"
        )
        return _compute_score_updates(
            Lookup(affected_products, PRODUCT_COL), review_table, model, rules
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        review_table.commit(
            batch_id, lambda: _compute_review_updates(batch, latest_table, scorer)
        )
        latest_table.commit(
            batch_id, lambda: review_table.changes(batch_id).filter("current")
        )
        score_table.commit(batch_id, lambda: rescore(batch_id))

    return start_foreach_batch(
        deliveries.select(*_BASE_REVIEW_COLUMNS, "title", "text"),
        out_dir,
        process_batch,
        interval,
    )


def read_success_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the eligible new launches and their scores as of the last committed batch."""
    return _score_table(spark, out_dir).read().filter("launch_date IS NOT NULL")
