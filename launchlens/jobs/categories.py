"""End-to-end data preparation that builds a separate dataset for each downloaded category."""

from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.config import LABEL_COL, PRODUCT_COL, LaunchRules
from launchlens.jobs import curate, datasets, ingest
from launchlens.operators.joins import key_presence
from launchlens.operators.sentiment import SentimentScorer
from launchlens.runtime import run_concurrently

_INDEX_COLUMNS = (
    "launch_date",
    "dataset_end",
    "reviews_28d",
    "future_reviews_28d",
    "keep_product",
)
_MODEL_TABLE_COLUMNS = (
    "avg_rating_28d",
    "helpful_mean_28d",
    "sentiment_mean_28d",
    LABEL_COL,
)
_SUMMARY_SCHEMA = (
    "category string, parent_asin string, launch_date timestamp, dataset_end timestamp, reviews_28d bigint,"
    " future_reviews_28d bigint, keep_product boolean, avg_rating_28d double, helpful_mean_28d double,"
    " sentiment_mean_28d double, success_label int, review_rows bigint, meta_rows bigint"
)


def category_folder(out_dir: str, category: str) -> str:
    """Return the directory for a category's curated tables and model table. Downstream stages also write there."""
    return f"{out_dir}/categories/category={quote(category, safe='')}"


def _prepare_category(
    spark: SparkSession,
    out_dir: str,
    scorer: SentimentScorer,
    rules: LaunchRules,
    category: str,
) -> DataFrame:
    category_dir = category_folder(out_dir, category)
    reviews, pages = (
        ingest.read_category_partition(spark, out_dir, kind, category)
        for kind in ingest.DUMP_KINDS
    )
    curated = curate.write_curated(reviews, pages, category_dir, rules)
    model_table = datasets.write_model_table(
        curated.window_reviews, curated.index, scorer, category_dir, rules
    )
    row_counts = key_presence(curated.reviews, curated.pages, PRODUCT_COL).toDF(
        PRODUCT_COL, "review_rows", "meta_rows"
    )
    summary = (
        curated.index.select(PRODUCT_COL, *_INDEX_COLUMNS)
        .join(
            model_table.select(PRODUCT_COL, *_MODEL_TABLE_COLUMNS), PRODUCT_COL, "left"
        )
        .join(row_counts, PRODUCT_COL, "left")
        .fillna(0, ["review_rows", "meta_rows"])
    )
    return summary.select(F.lit(category).alias("category"), "*")


def prepare_categories(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    scorer: SentimentScorer,
    rules: LaunchRules = LaunchRules(),
) -> DataFrame:
    """Ingest, curate and label each category that has both review and metadata files.

    Returns one row per category and product. Each category is read from its partitions of the raw tables.
    A rerun skips files that were already ingested and overwrites the other tables.
    """
    categories = ingest.ingest_paired(spark, raw_dir, out_dir)
    summaries = run_concurrently(
        spark,
        [
            partial(_prepare_category, spark, out_dir, scorer, rules, category)
            for category in categories
        ],
    )
    return reduce(
        DataFrame.union, summaries, spark.createDataFrame([], _SUMMARY_SCHEMA).limit(0)
    )
