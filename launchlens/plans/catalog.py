"""Queries on product pages: reconciliation against the reviews and profiling of candidate features."""

from pyspark.sql import DataFrame, SparkSession

from launchlens.config import PRODUCT_COL
from launchlens.functions.numeric import aliased_columns
from launchlens.operators import curation, pages
from launchlens.plans import inputs
from launchlens.reports import catalog
from launchlens.sources.tables import load_pages, load_reviews


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join coverage between reviews and pages, and the number of products with multiple variants."""
    return catalog.join_coverage(
        load_reviews(spark, data_dir), load_pages(spark, data_dir)
    )


def unmatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that have reviews but no page, or a page but no reviews."""
    return catalog.find_unmatched_products(
        load_reviews(spark, data_dir), load_pages(spark, data_dir)
    )


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category distribution and missing price and store rates for all, reviewed and curated products."""
    return catalog.category_distribution(
        load_pages(spark, data_dir), inputs.product_index(spark, data_dir)
    )


def meta_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the pages' average ratings and rating counts against the crawled reviews."""
    return catalog.reconcile_review_stats(
        load_reviews(spark, data_dir), load_pages(spark, data_dir)
    )


def meta_completeness_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's price availability, brand, and the completeness of its feature bullets and description."""
    return load_pages(spark, data_dir).select(
        PRODUCT_COL, *pages.completeness_signals()
    )


def details_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage of each free-form attribute, to identify candidate features."""
    return pages.detail_coverage(load_pages(spark, data_dir))


def detail_value_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's values for the five most common attributes, bucketing rare and missing values."""
    all_pages = load_pages(spark, data_dir)
    return pages.grouped_details(all_pages, pages.most_common_detail_keys(all_pages))


def meta_one_hot_encoding(
    spark: SparkSession, data_dir: str, max_categories: int = pages.MAX_INDICATORS
) -> DataFrame:
    """One-hot encode each page's store and category, grouping all but the 25 largest stores into one bucket."""
    all_pages = load_pages(spark, data_dir)
    store_vocab = pages.store_vocabulary(all_pages)
    category_vocab = pages.category_vocabulary(all_pages, max_categories)
    encoded = aliased_columns(
        store_group=store_vocab.group(),
        store_flags=store_vocab.flags(),
        category_flags=category_vocab.flags(),
    )
    return all_pages.select(PRODUCT_COL, *encoded)


def largest_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 largest stores and their share of pages, to show the coverage of the one-hot store encoding."""
    return catalog.largest_stores(load_pages(spark, data_dir))


def _kept_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.kept_pages(
        load_pages(spark, data_dir), inputs.product_index(spark, data_dir)
    )


def store_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stores by their number of curated products. A model cannot generalise from single-product stores."""
    return catalog.stores_by_size(_kept_pages(spark, data_dir))


def store_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of curated products per store, with 50 equal-width bins."""
    return catalog.store_size_histogram(_kept_pages(spark, data_dir))


def success_by_price_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success rate of curated products by price bucket, including products with no price."""
    return catalog.success_by_price(
        inputs.rated_products(spark, data_dir), load_pages(spark, data_dir)
    )
