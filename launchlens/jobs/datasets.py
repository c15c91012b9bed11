"""Feature jobs: write and validate the 28-day model table and the 90-day variant datasets."""

from pyspark.sql import DataFrame

from launchlens.config import PRODUCT_COL, LaunchRules, VariantRules
from launchlens.functions.numeric import aliased_columns
from launchlens.operators import launch_features, variants
from launchlens.operators.joins import key_presence
from launchlens.operators.pages import (
    MAX_INDICATORS,
    category_vocabulary,
    store_vocabulary,
)
from launchlens.operators.sentiment import SentimentScorer
from launchlens.operators.summaries import null_profile
from launchlens.runtime import checkpoint, run_concurrently, log_summary
from launchlens.sources.csv_files import read_csv, write_csv
from launchlens.sources.tables import read_table, write_table

MODEL_TABLE = "model_data"
VARIANT_CSV = "product_data"
MERGED_VARIANT_CSV = "merged_product_data"


class TableValidationError(Exception):
    """Raised when a written table violates a constraint that downstream stages rely on."""


def write_model_table(
    curated_reviews: DataFrame,
    index: DataFrame,
    scorer: SentimentScorer,
    out_dir: str,
    rules: LaunchRules = LaunchRules(),
) -> DataFrame:
    """Overwrite the model table from the curated reviews, then read it back, validate it and return it."""
    write_table(
        launch_features.model_table(curated_reviews, index, scorer, rules),
        out_dir,
        MODEL_TABLE,
    )
    stored_df = read_table(index.sparkSession, out_dir, MODEL_TABLE)
    check_model_table(stored_df, index)
    return stored_df


def check_model_table(model_df: DataFrame, index: DataFrame) -> None:
    """Validate that the table has the 48 expected columns, exactly one row per kept product and no other rows."""
    if tuple(model_df.columns) != launch_features.MODEL_COLUMNS:
        raise TableValidationError(
            f"The model table has the wrong columns: {', '.join(model_df.columns)}."
        )
    key_counts = key_presence(model_df, index.filter("keep_product"), PRODUCT_COL)
    invalid_count = key_counts.filter("left_rows != 1 OR right_rows != 1").count()
    if invalid_count:
        raise TableValidationError(
            f"{invalid_count} products don't have exactly one row in both the model table and the kept index."
        )


def write_variant_dataset(
    reviews: DataFrame,
    scorer: SentimentScorer,
    out_dir: str,
    rules: VariantRules = VariantRules(),
) -> DataFrame:
    """Write the 90-day dataset as CSV, then read it back, validate it and return it."""
    dataset = variants.variant_dataset(reviews, scorer, rules)
    write_csv(dataset, out_dir, VARIANT_CSV)
    stored_df = read_csv(dataset.sparkSession, out_dir, VARIANT_CSV, dataset.schema)
    # A non-null std_rating implies at least two reviews, so std_review_length must also be non-null.
    invalid_count = stored_df.filter(
        "std_rating IS NOT NULL AND std_review_length IS NULL"
    ).count()
    if invalid_count:
        raise TableValidationError(
            f"{invalid_count} variants have a std_rating but no std_review_length."
        )
    return stored_df


def write_merged_variant_dataset(
    dataset: DataFrame,
    pages: DataFrame,
    out_dir: str,
    max_categories: int = MAX_INDICATORS,
) -> DataFrame:
    """Impute missing values in the 90-day dataset, join the page features, and write it as one-hot encoded CSV.

    Logs the page match rate and the remaining null counts. Returns the DataFrame before category and store group
    are encoded. Raises an error if there are more than ``max_categories`` categories.
    """
    spark = dataset.sparkSession
    store_vocab, category_vocab, imputed_df = run_concurrently(
        spark,
        [
            lambda: store_vocabulary(pages),
            lambda: category_vocabulary(pages, max_categories),
            lambda: variants.fill_missing_features(dataset),
        ],
    )
    merged_df = checkpoint(variants.with_page_features(imputed_df, pages, store_vocab))
    indicator_cols = [
        *category_vocab.flag_columns("main_category", "category"),
        *store_vocab.flag_columns("store_group", "store"),
    ]
    encoded_df = merged_df.select("*", *indicator_cols).drop(
        PRODUCT_COL, "has_page", "main_category", "store_group"
    )

    match_aggs = aliased_columns(
        products="count(*)",
        with_page="count(has_page)",
        share="try_divide(count(has_page), count(*))",
    )
    null_counts = (
        null_profile(merged_df.drop("has_page"))
        .filter("missing_count > 0")
        .select("column_name", "missing_count")
    )
    run_concurrently(
        spark,
        [
            lambda: write_csv(encoded_df, out_dir, MERGED_VARIANT_CSV),
            lambda: log_summary(
                "Products matching a page",
                merged_df.select(PRODUCT_COL, "has_page").distinct().agg(*match_aggs),
            ),
            lambda: log_summary("Remaining nulls", null_counts),
        ],
    )
    return merged_df
