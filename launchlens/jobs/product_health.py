"""Build the product health dashboard table: each product's stage, score, recent review metrics and page metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.config import EARLY_DAYS, LABEL_COL, PRODUCT_COL, LaunchRules
from launchlens.functions.epoch import MILLIS_PER_DAY
from launchlens.functions.numeric import aliased_columns, nan_to_null
from launchlens.models.feature_sets import NO_HELPFUL
from launchlens.models.logistic import train_logistic
from launchlens.operators import curation, launch_features, timeline
from launchlens.operators.sentiment import SentimentScorer
from launchlens.runtime import checkpoint
from launchlens.sources.parquet import nullify_nan_ratings
from launchlens.sources.tables import write_table

HEALTH_TABLE = "product_health"
RECENT_DAYS = EARLY_DAYS


def recent_activity(reviews: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Aggregate review count, mean rating and mean sentiment per product over the dataset's last 28 calendar days."""
    last_day = (reviews.agg(F.max("timestamp")).first()[0] or 0) // MILLIS_PER_DAY
    # A literal bound allows predicate pushdown, which skips older files and row groups.
    recent_reviews = nullify_nan_ratings(reviews).filter(
        F.col("timestamp") >= (last_day - RECENT_DAYS + 1) * MILLIS_PER_DAY
    )
    agg_exprs = aliased_columns(
        recent_reviews="count(*)",
        recent_rating="avg(rating)",
        recent_sentiment="avg(sentiment)",
    )
    return scorer.score_reviews(recent_reviews).groupBy(PRODUCT_COL).agg(*agg_exprs)


def product_health(
    reviews: DataFrame,
    pages: DataFrame,
    scorer: SentimentScorer,
    rules: LaunchRules = LaunchRules(),
) -> DataFrame:
    """Build the health table, with one row per reviewed product.

    A product is 'sparse' if it has too few early reviews for a score, 'pending' while its outcome window is open,
    and 'labelled' afterwards. The recommended model is trained on the labelled products. Page metadata is for
    display only and doesn't affect the score.
    """
    is_observable = curation.is_observable(timeline.dataset_end(reviews), rules)
    stage = (
        F.when(~curation.is_eligible(rules), "sparse")
        .when(is_observable, "labelled")
        .otherwise("pending")
    )
    launches = timeline.launch_dates(reviews).select(PRODUCT_COL, "launch_date")
    features = launch_features.features_since_launch(reviews, launches, scorer, rules)
    products = checkpoint(features.withColumn("stage", stage))
    model = train_logistic(products.filter("stage = 'labelled'"), NO_HELPFUL)

    performance_cols = aliased_columns(
        success_label=F.when(F.col("stage") == "labelled", F.col(LABEL_COL)),
        score=F.when(F.col("stage") != "sparse", model.probability()),
        early_rating="avg_rating_28d",
        early_sentiment="sentiment_mean_28d",
    )
    numeric_cols = {name: nan_to_null(name) for name in ("price", "average_rating")}
    metadata_cols = [
        "title",
        "main_category",
        "store",
        *aliased_columns(brand="details['Brand']", **numeric_cols),
        "rating_number",
    ]
    metadata_df = pages.select(PRODUCT_COL, *metadata_cols)
    health_df = (
        products.select(
            PRODUCT_COL, "launch_date", "reviews_28d", "stage", *performance_cols
        )
        .join(recent_activity(reviews, scorer), PRODUCT_COL, "left")
        .join(metadata_df, PRODUCT_COL, "left")
        .fillna(0, ["recent_reviews"])
    )
    trend_cols = [
        "recent_reviews",
        "early_rating",
        "recent_rating",
        "early_sentiment",
        "recent_sentiment",
    ]
    return health_df.select(
        PRODUCT_COL,
        "launch_date",
        "reviews_28d",
        "stage",
        LABEL_COL,
        "score",
        *trend_cols,
        *metadata_df.drop(PRODUCT_COL).columns
    )


def write_product_health(
    reviews: DataFrame,
    pages: DataFrame,
    scorer: SentimentScorer,
    out_dir: str,
    rules: LaunchRules = LaunchRules(),
) -> DataFrame:
    """Write ``product_health``, overwriting any existing table, and return the stored table."""
    return write_table(
        product_health(reviews, pages, scorer, rules), out_dir, HEALTH_TABLE
    )
