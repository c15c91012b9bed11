"""Data curation queries: raw dump validation, curated tables, and incremental updates from the review feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.jobs import curate, feed_merge
from launchlens.operators import curation
from launchlens.plans import inputs
from launchlens.runtime import checkpoint, new_work_dir
from launchlens.sources import dumps
from launchlens.sources.parquet import nullify_nan_ratings
from launchlens.sources.tables import (
    load_dump_lines,
    load_feed,
    load_pages,
    load_reviews,
    table_path,
    write_table,
)

FEED_BATCHES = 3


def pair_category_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which categories have both a review file and a metadata file, with line counts."""
    return dumps.pair_files_by_category(load_dump_lines(spark, data_dir))


def dump_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable, blank, malformed and incomplete lines in each dump file."""
    return dumps.line_quality(load_dump_lines(spark, data_dir))


def curate_launch_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the curation job and return the resulting product index."""
    paths = table_path(data_dir, "reviews"), table_path(data_dir, "product_meta")
    return curate.run_curation(spark, *paths, new_work_dir(spark, "curated")).index


def curated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all reviews of kept products, with ``day_from_launch`` added."""
    reviews = load_reviews(spark, data_dir)
    index = inputs.product_index(spark, data_dir)
    return curate.write_filtered_reviews(
        reviews, index, new_work_dir(spark, "curated")
    ).drop(*curate.REVIEW_PARTITIONS)


def curated_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return metadata for kept products. ``details`` is returned as map entries sorted by key."""
    kept_pages = curation.kept_pages(
        load_pages(spark, data_dir), inputs.product_index(spark, data_dir)
    )
    written_pages = write_table(
        kept_pages, new_work_dir(spark, "curated"), curate.PAGE_TABLE
    )
    return written_pages.withColumn("details", F.sort_array(F.map_entries("details")))


def curation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report kept product counts and key integrity for the curated tables."""
    index = checkpoint(inputs.product_index(spark, data_dir))
    return curation.quality_report(
        index, curation.kept_reviews(load_reviews(spark, data_dir), index)
    )


def curated_sanity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three curated tables, read them back, and check their grain, day range and consistency."""
    output_dir = new_work_dir(spark, "curated")
    tables = curate.write_curated(
        load_reviews(spark, data_dir), load_pages(spark, data_dir), output_dir
    )
    return curation.sanity_checks(tables.index, tables.reviews, tables.pages)


def unobservable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products launched too recently to have a traction flag, with the number of days observed."""
    return curation.get_unobservable_products(inputs.product_index(spark, data_dir))


def merge_review_feed(
    spark: SparkSession, data_dir: str, batches: int = FEED_BATCHES
) -> DataFrame:
    """Upsert the feed into the review store in batches and return every row with its merge status."""
    store = feed_merge.review_store(
        load_reviews(spark, data_dir), new_work_dir(spark, "merged-reviews")
    )
    deliveries = load_feed(spark, data_dir)
    for batch in feed_merge.split_delivery_batches(deliveries, batches):
        feed_merge.apply_deliveries(store, batch)
    store.compact()
    return nullify_nan_ratings(store.read()).drop("text", "images", "delivery_id")


def refresh_product_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product index, refresh it from the feed, and flag new or changed products."""
    reviews = load_reviews(spark, data_dir)
    deliveries = load_feed(spark, data_dir)
    return feed_merge.refresh_stored_index(
        reviews, deliveries, new_work_dir(spark, "product-index")
    )
