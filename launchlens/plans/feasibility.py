"""Label feasibility queries: review coverage over time and early review volume per product."""

from pyspark.sql import DataFrame, SparkSession

from launchlens.operators import timeline
from launchlens.plans import inputs
from launchlens.reports import feasibility
from launchlens.sources.tables import load_reviews


def product_coverage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's review date range and whether it covers the outcome window."""
    return timeline.coverage_stats(load_reviews(spark, data_dir))


def label_feasibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that can be labelled and summarise early review volume."""
    return feasibility.coverage_summary(product_coverage_stats(spark, data_dir))


def eligibility_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count eligible products at each threshold for the minimum number of early reviews."""
    return feasibility.threshold_sweep(product_coverage_stats(spark, data_dir))


def launch_year_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise product count, early traction and labelable share by launch year."""
    return feasibility.summarise_launch_cohorts(product_coverage_stats(spark, data_dir))


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that pass each curation filter, with the share that have no outcome-window reviews."""
    return feasibility.eligibility_funnel(inputs.product_index(spark, data_dir))
