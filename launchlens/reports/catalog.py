"""Product page reports: join coverage against reviews and profiling of candidate feature columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.config import LABEL_COL, PRODUCT_COL, VARIANT_COL
from launchlens.functions.numeric import aliased_columns, nan_to_null, percent
from launchlens.operators import ordering, summaries
from launchlens.operators.joins import key_presence
from launchlens.operators.pages import TOP_STORES, completeness_signals

GAP_PERCENTILES = (50, 75, 90, 95, 99)
STORE_SIZE_BINS = 50


def join_coverage(reviews: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row of exact counts: distinct ids, and matched, unmatched and multi-variant products."""
    reviewed = F.expr("count_if(left_rows > 0)")
    matched = F.expr("count_if(left_rows > 0 AND right_rows > 0)")
    multi_variant = F.expr("count_if(left_rows > 1)")
    metrics = aliased_columns(
        reviewed_products=reviewed,
        reviewed_variants=reviews.agg(F.count_distinct(VARIANT_COL)).scalar(),
        reviewers=reviews.agg(F.count_distinct("user_id")).scalar(),
        meta_products="count_if(right_rows > 0)",
        matched_products=matched,
        without_meta="count_if(right_rows = 0)",
        without_reviews="count_if(left_rows = 0)",
        multi_variant_products=multi_variant,
        match_pct=percent(matched, reviewed),
        multi_variant_pct=percent(multi_variant, reviewed),
    )
    return key_presence(
        reviews.select(PRODUCT_COL, VARIANT_COL).distinct(), pages, PRODUCT_COL
    ).agg(*metrics)


def find_unmatched_products(reviews: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per product found in only one table, with the name of the table it is missing from."""
    columns = aliased_columns(
        missing_from="if(left_rows = 0, 'reviews', 'product_meta')",
        review_count="left_rows",
    )
    return (
        key_presence(reviews, pages, PRODUCT_COL)
        .filter("left_rows = 0 OR right_rows = 0")
        .select(PRODUCT_COL, *columns)
    )


def category_distribution(pages: DataFrame, product_index: DataFrame) -> DataFrame:
    """Return each category's share and missing-value rates among 'all', 'reviewed' and 'kept' products."""
    joined = pages.filter("main_category IS NOT NULL").join(
        product_index, PRODUCT_COL, "left"
    )
    populations = {
        "all": F.lit(True),
        "reviewed": F.col("keep_product").isNotNull(),
        "kept": F.col("keep_product"),
    }
    metrics = aliased_columns(
        products="count(*)",
        pct_price_missing=percent(
            F.count_if(nan_to_null("price").isNull()), F.count("*")
        ),
        pct_store_missing="100 * count_if(store IS NULL) / count(*)",
    )
    stats = (
        summaries.explode_segments(joined, "population", populations)
        .groupBy("population", "main_category")
        .agg(*metrics)
    )
    return ordering.running_totals(
        stats, ["main_category"], ["products"], ["population"]
    ).select(
        "population",
        "main_category",
        "products",
        percent("products", "products_total").alias("pct_of_population"),
        "pct_price_missing",
        "pct_store_missing",
    )


def reconcile_review_stats(reviews: DataFrame, pages: DataFrame) -> DataFrame:
    """Summarise reviewed products' mean ratings and counts from reviews and from pages, plus their differences."""
    review_stats = reviews.groupBy(PRODUCT_COL).agg(
        *aliased_columns(stars="avg(rating)", reviews="count(*)")
    )
    page_rating = nan_to_null("average_rating")
    measures = review_stats.join(pages, PRODUCT_COL, "left").select(
        *aliased_columns(
            avg_rating_reviews="stars",
            rating_counts="reviews",
            average_rating=page_rating,
            rating_number="rating_number",
            rating_gap=F.col("stars") - page_rating,
            rating_count_gap="double(rating_number) - reviews",
        )
    )
    quantiles = {f"p{p}": p / 100 for p in GAP_PERCENTILES}
    unpivoted = ordering.unpivot_columns(measures, measures.columns, "measure")
    summary = ordering.describe(unpivoted, "value", quantiles, ["measure"])
    return summaries.with_all_labels(
        summary, "measure", measures.columns, ["rows", "filled"]
    ).select(
        "measure",
        *aliased_columns(
            products="filled",
            missing_count="rows - filled",
            mean_value="mean",
            std_value="std",
            min_value="min",
        ),
        *quantiles,
        *aliased_columns(max_value="max"),
    )


def _store_sizes(pages: DataFrame, count_col: str) -> DataFrame:
    return (
        pages.filter("store IS NOT NULL")
        .groupBy("store")
        .agg(F.count("*").alias(count_col))
    )


def stores_by_size(pages: DataFrame) -> DataFrame:
    """Count stores by their number of products."""
    return (
        _store_sizes(pages, "products_per_store")
        .groupBy("products_per_store")
        .agg(F.count("*").alias("stores"))
    )


def store_size_histogram(pages: DataFrame, bins: int = STORE_SIZE_BINS) -> DataFrame:
    """Return an equal-width histogram of products per store."""
    histogram = summaries.histograms(
        _store_sizes(pages, "products"), "products", {"all": (F.lit(True), bins)}
    )
    return histogram.drop("segment").withColumnRenamed("rows", "stores")


def largest_stores(pages: DataFrame, top_n: int = TOP_STORES) -> DataFrame:
    """Rank the top stores by product page count, with their share of all pages."""
    top_stores = ordering.largest(
        _store_sizes(pages, "products"), "products", "store", top_n, "store_rank"
    )
    return top_stores.withColumn(
        "pct_of_products", percent("products", pages.agg(F.count("*")).scalar())
    )


def success_by_price(labelled: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the success rate per price bucket. Labelled products without a price or page fall in the null bucket."""
    prices = pages.select(
        PRODUCT_COL, nan_to_null("price").alias("price"), *completeness_signals()
    )
    metrics = aliased_columns(
        products="count(*)",
        min_price="min(price)",
        max_price="max(price)",
        success_rate=F.avg(LABEL_COL),
    )
    return (
        labelled.join(prices, PRODUCT_COL, "left").groupBy("price_bucket").agg(*metrics)
    )
