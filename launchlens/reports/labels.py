"""Success label reports: class balance and the predictive power of individual early signals.

``products`` holds the retained products with their features and labels, as built by ``launch_features``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.config import EARLY_DAYS, LABEL_COL, PRODUCT_COL
from launchlens.functions import text
from launchlens.functions.epoch import utc_year
from launchlens.functions.numeric import aliased_columns
from launchlens.operators import (
    evaluation,
    launch_features,
    ordering,
    summaries,
    timeline,
)
from launchlens.operators.launch_features import SENTIMENT_SCALE
from launchlens.operators.sentiment import SentimentScorer, truncate_to_scored_text
from launchlens.runtime import checkpoint

LABEL_COLUMNS = (LABEL_COL, "traction_label", "rating_stability")
SIGNALS = {"rating": "avg_rating_28d", "volume": "reviews_28d"}
TOP_K_VALUES = (20, 50, 70, 100, 150, 250, 500)
SUMMARY_QUANTILES = {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1.0}
MIN_REVIEW_THRESHOLDS = (3, 5, 7, 10)
TRACTION_BINS = 50
LOW_TRACTION_REVIEWS = 20
# Round means to this many decimals before comparing, so floating-point error doesn't break ties.
TIE_DECIMALS = 9


def mean_sentiment() -> Column:
    """Return a product's mean early sentiment, rounded for stable comparison."""
    return F.round("sentiment_mean_28d", TIE_DECIMALS)


def class_balance(products: DataFrame) -> DataFrame:
    """Return the positive count, negative count and positive rate for each label."""

    def build_metrics(is_positive: Column) -> list[Column]:
        rate = F.avg(is_positive.cast("int"))
        return aliased_columns(
            positives=F.count_if(is_positive),
            negatives=F.count_if(~is_positive),
            positive_rate=rate,
        )

    return summaries.segment_report(
        products,
        "label_name",
        {name: F.col(name) == 1 for name in LABEL_COLUMNS},
        build_metrics,
    )


def prevalence_by_cohort(
    products: DataFrame, thresholds: Sequence[int] = MIN_REVIEW_THRESHOLDS
) -> DataFrame:
    """Return label rates by launch year for the products meeting each minimum early review count."""
    segments = {
        threshold: F.col("reviews_28d") >= threshold for threshold in thresholds
    }
    year = utc_year(F.unix_millis("launch_date")).alias("launch_year")
    rates = aliased_columns(
        products="count(*)",
        traction_rate="avg(traction_label)",
        success_rate=F.avg(LABEL_COL),
    )
    return (
        summaries.explode_segments(products, "min_reviews", segments)
        .groupBy(year, "min_reviews")
        .agg(*rates)
    )


def traction_histograms(products: DataFrame) -> DataFrame:
    """Return histograms of outcome-window review counts for all products and for low-traction products."""
    is_low_traction = F.col("future_reviews_28d") < LOW_TRACTION_REVIEWS
    segments = {
        "all": (F.lit(True), TRACTION_BINS),
        f"below_{LOW_TRACTION_REVIEWS}": (is_low_traction, LOW_TRACTION_REVIEWS),
    }
    return summaries.histograms(
        products, "future_reviews_28d", segments
    ).withColumnRenamed("rows", "products")


def sentiment_by_success(products: DataFrame) -> DataFrame:
    """Return the five-number summary of early sentiment for each label class."""
    quantiles = {
        f"sentiment_{name}": probability
        for name, probability in SUMMARY_QUANTILES.items()
    }
    summary = ordering.describe(products, "sentiment_mean_28d", quantiles, [LABEL_COL])
    return summary.select(LABEL_COL, F.col("rows").alias("products"), *quantiles)


def rating_sentiment_grid(products: DataFrame) -> DataFrame:
    """Return the success rate by early rating (in half-star buckets) and early sentiment polarity."""
    group_cols = aliased_columns(
        rating_from="floor(avg_rating_28d * 2) / 2",
        polarity=text.polarity(mean_sentiment()),
    )
    metrics = aliased_columns(
        products="count(*)",
        mean_sentiment="avg(sentiment_mean_28d)",
        success_rate=F.avg(LABEL_COL),
    )
    return products.groupBy(*group_cols).agg(*metrics)


def _unpivot_scores(
    products: DataFrame, score_cols: list[str], name_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the scores in long format and a DataFrame of score names, as ``evaluation`` expects."""
    scores = ordering.unpivot_columns(
        products, score_cols, name_col, [PRODUCT_COL, LABEL_COL]
    ).withColumnRenamed("value", "score")
    return scores, summaries.label_rows(products.sparkSession, **{name_col: score_cols})


def _select_signals(products: DataFrame) -> DataFrame:
    return products.select(PRODUCT_COL, LABEL_COL, *aliased_columns(**SIGNALS))


def signal_metrics_at_k(
    products: DataFrame, ks: Sequence[int] = TOP_K_VALUES
) -> DataFrame:
    """Return precision, recall and lift at each k when ranking by early rating and by early volume."""
    return evaluation.metrics_at_k(
        *_unpivot_scores(
            checkpoint(_select_signals(products)), list(SIGNALS), "signal"
        ),
        ks,
    )


def signal_auc_metrics(products: DataFrame) -> DataFrame:
    """Return average precision and ROC-AUC when ranking by early rating and by early volume."""
    return evaluation.areas_under_curves(
        *_unpivot_scores(_select_signals(products), list(SIGNALS), "signal")
    ).drop("base_rate")


def title_comparison(reviews: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Compare ranking metrics for early sentiment scored with and without titles. Expects raw reviews."""
    labelled = launch_features.rating_features(reviews).select(
        PRODUCT_COL, "launch_date", LABEL_COL
    )
    text_inputs = {
        "title_and_body": text.sentiment_input_text(),
        "body_only": text.tail("text"),
    }
    scored = scorer.score(
        timeline.reviews_through_day(
            truncate_to_scored_text(reviews), labelled, EARLY_DAYS - 1
        ),
        **text_inputs,
    )
    means = {
        name: f"round(sum(rint({name} * {SENTIMENT_SCALE})) / (count(*) * {SENTIMENT_SCALE}), {TIE_DECIMALS})"
        for name in text_inputs
    }
    products = scored.groupBy(PRODUCT_COL, LABEL_COL).agg(*aliased_columns(**means))
    summary = evaluation.ranking_summary(
        *_unpivot_scores(products, list(text_inputs), "text_source"), ks=[100]
    )
    return summary.select(
        "text_source", "products", "pr_auc", "roc_auc", "precision_at_100"
    )
