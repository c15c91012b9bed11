"""Curation job: build the three base tables for modelling from raw reviews and product pages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.config import PRODUCT_COL, LaunchRules
from launchlens.functions.epoch import utc_year
from launchlens.operators import curation, timeline
from launchlens.runtime import run_concurrently, log_summary
from launchlens.sources import files
from launchlens.sources.parquet import read_parquet, read_review_files
from launchlens.sources.tables import read_table, table_path, write_table

INDEX_TABLE = "product_index"
REVIEW_TABLE = "reviews_filtered"
PAGE_TABLE = "meta_clean_filtered"
# Partition columns of the curated reviews. launch_window is 'early', 'outcome' or 'later'.
REVIEW_PARTITIONS = ("launch_window", "launch_year")


@dataclass(frozen=True)
class CuratedTables:
    """The product index and the kept products' reviews and pages. ``pages`` is None if none were provided."""

    index: DataFrame
    partitioned_reviews: DataFrame
    pages: DataFrame | None = None

    @property
    def reviews(self) -> DataFrame:
        return self.partitioned_reviews.drop(*REVIEW_PARTITIONS)

    @property
    def window_reviews(self) -> DataFrame:
        """Reviews from days 0 to 55 after launch. Partition pruning skips all later reviews."""
        return self.partitioned_reviews.filter("launch_window != 'later'").drop(
            *REVIEW_PARTITIONS
        )


def write_filtered_reviews(
    reviews: DataFrame, index: DataFrame, out_dir: str
) -> DataFrame:
    """Write the kept products' reviews and return the stored table, including the ``REVIEW_PARTITIONS`` columns."""
    launch_window = F.expr(
        f"CASE WHEN {timeline.IS_EARLY} THEN 'early' WHEN {timeline.IS_OUTCOME} THEN 'outcome' END"
    )
    partition_exprs = F.coalesce(launch_window, F.lit("later")), utc_year(
        F.unix_millis("launch_date")
    )
    filtered_df = curation.kept_reviews(reviews, index).withColumns(
        dict(zip(REVIEW_PARTITIONS, partition_exprs))
    )
    return write_table(filtered_df, out_dir, REVIEW_TABLE, REVIEW_PARTITIONS)


def write_curated(
    reviews: DataFrame,
    pages: DataFrame | None,
    out_dir: str,
    rules: LaunchRules = LaunchRules(),
) -> CuratedTables:
    """Write the curated tables, overwriting existing ones. Reviews and pages are filtered by the stored index."""
    index = write_table(curation.product_index(reviews, rules), out_dir, INDEX_TABLE)
    write_tasks = [lambda: write_filtered_reviews(reviews, index, out_dir)]
    if pages is not None:
        write_tasks.append(
            lambda: write_table(curation.kept_pages(pages, index), out_dir, PAGE_TABLE)
        )
    return CuratedTables(index, *run_concurrently(reviews.sparkSession, write_tasks))


def run_curation(
    spark: SparkSession,
    reviews_path: str,
    meta_path: str | None,
    out_dir: str,
    rules: LaunchRules = LaunchRules(),
    timestamp_unit: str = "ms",
) -> CuratedTables:
    """Curate the Parquet inputs and log the data quality report. Fails before any write if an input is unreadable."""
    reviews = read_review_files(spark, {reviews_path: timestamp_unit})
    pages = read_parquet(spark, meta_path, [PRODUCT_COL]) if meta_path else None
    tables = write_curated(reviews, pages, out_dir, rules)
    log_summary(
        "Curation quality", curation.quality_report(tables.index, tables.reviews)
    )
    return tables


def read_curated(spark: SparkSession, out_dir: str) -> CuratedTables:
    """Read the tables written by ``write_curated``."""
    has_pages = files.exists(spark, table_path(out_dir, PAGE_TABLE))
    return CuratedTables(
        read_table(spark, out_dir, INDEX_TABLE, curation.INDEX_COLUMNS),
        read_table(
            spark,
            out_dir,
            REVIEW_TABLE,
            [PRODUCT_COL, "launch_date", "day_from_launch"],
        ),
        read_table(spark, out_dir, PAGE_TABLE, [PRODUCT_COL]) if has_pages else None,
    )
