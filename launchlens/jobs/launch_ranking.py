"""Rank launches whose outcome isn't known yet. All stages share one output directory, so each can resume from
the output of the upstream stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.config import LABEL_COL, PRODUCT_COL, LaunchRules
from launchlens.jobs.curate import run_curation
from launchlens.jobs.datasets import MODEL_TABLE, write_model_table
from launchlens.models.feature_sets import NO_HELPFUL
from launchlens.models.logistic import LogisticModel, train_logistic
from launchlens.operators import launch_features
from launchlens.operators.ordering import with_position
from launchlens.operators.sentiment import SentimentScorer
from launchlens.runtime import run_concurrently
from launchlens.sources.parquet import read_review_files
from launchlens.sources.tables import read_table, write_table

RECENT_TABLE = "recent_features"
RANKING_TABLE = "launch_ranking"


def write_recent_features(
    reviews: DataFrame, index: DataFrame, scorer: SentimentScorer, out_dir: str
) -> DataFrame:
    """Write features for eligible products that are too recent to label, using their early reviews to date."""
    recent_launches = index.filter("eligible AND NOT observable_55d").select(
        PRODUCT_COL, "launch_date"
    )
    # No review predates its product's launch, so this bound can be pushed down to skip older files and row groups.
    min_launch_ms = F.lit(
        recent_launches.agg(F.unix_millis(F.min("launch_date"))).first()[0]
    )
    features = launch_features.features_since_launch(
        reviews.filter(F.col("timestamp") >= min_launch_ms), recent_launches, scorer
    )
    return write_table(features.drop(*launch_features.OUTCOMES), out_dir, RECENT_TABLE)


def write_success_model(spark: SparkSession, out_dir: str) -> LogisticModel:
    """Fit the recommended model on the full stored model table and save it."""
    train_df = read_table(spark, out_dir, MODEL_TABLE, [LABEL_COL, *NO_HELPFUL])
    model = train_logistic(train_df, NO_HELPFUL)
    model.save(spark, out_dir)
    return model


def rank_launches(features: DataFrame, model: LogisticModel) -> DataFrame:
    """Rank launches by score, each with its top contributing feature. Empty if the model had no training rows."""
    scored_df = model.score(features).filter("score IS NOT NULL")
    explained_df = scored_df.select(
        PRODUCT_COL,
        "launch_date",
        "reviews_28d",
        "score",
        model.top_feature().alias("top_feature"),
    )
    ranked_df = with_position(
        explained_df, [F.desc("score"), PRODUCT_COL], "launch_rank"
    )
    return ranked_df.select(
        PRODUCT_COL, "launch_date", "reviews_28d", "score", "launch_rank", "top_feature"
    )


def write_ranking(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rank the stored recent launches with the saved model and write the result."""
    features = read_table(spark, out_dir, RECENT_TABLE, NO_HELPFUL)
    model = LogisticModel.load(spark, out_dir)
    return write_table(rank_launches(features, model), out_dir, RANKING_TABLE)


def run_launch_ranking(
    spark: SparkSession,
    reviews_path: str,
    meta_path: str | None,
    scorer: SentimentScorer,
    out_dir: str,
    rules: LaunchRules = LaunchRules(),
    timestamp_unit: str = "ms",
) -> DataFrame:
    """Run curation, feature engineering, training and ranking, and return the ranking."""
    curated = run_curation(
        spark, reviews_path, meta_path, out_dir, rules, timestamp_unit
    )
    reviews = read_review_files(spark, {reviews_path: timestamp_unit})

    def run_training() -> None:
        write_model_table(curated.window_reviews, curated.index, scorer, out_dir, rules)
        write_success_model(spark, out_dir)

    run_concurrently(
        spark,
        [
            run_training,
            lambda: write_recent_features(reviews, curated.index, scorer, out_dir),
        ],
    )
    return write_ranking(spark, out_dir)
