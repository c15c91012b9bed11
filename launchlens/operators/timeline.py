"""Compute review timelines relative to each product's launch, defined as its first review.

Window counts are pre-aggregated by product and day to limit skew: even a heavily reviewed product is
reduced to one row per day before its rows are shuffled to a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlens.config import EARLY_DAYS, LAST_OUTCOME_DAY, PRODUCT_COL
from launchlens.functions.epoch import (
    calendar_days,
    epoch_day,
    utc_date,
    truncate_to_second,
)
from launchlens.functions.numeric import aliased_columns
from launchlens.operators.joins import Lookup

# SQL conditions on day_from_launch.
IS_EARLY = f"day_from_launch < {EARLY_DAYS}"
IS_OUTCOME = f"day_from_launch BETWEEN {EARLY_DAYS} AND {LAST_OUTCOME_DAY}"
IN_EITHER_WINDOW = f"day_from_launch <= {LAST_OUTCOME_DAY}"


def product_days(reviews: DataFrame) -> DataFrame:
    """Return the count (``reviews``) and earliest timestamp (``first_millis``) per product and ``epoch_day``."""
    grouped = reviews.groupBy(PRODUCT_COL, epoch_day("timestamp").alias("epoch_day"))
    return grouped.agg(
        *aliased_columns(reviews="count(*)", first_millis="min(timestamp)")
    )


def with_day_from_launch(daily_counts: DataFrame) -> DataFrame:
    """Add day_from_launch, the calendar days since the product's first review, to ``product_days`` output."""
    launch_day = F.min("epoch_day").over(Window.partitionBy(PRODUCT_COL))
    return daily_counts.withColumn("day_from_launch", F.col("epoch_day") - launch_day)


def launch_counts(daily_counts: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate ``with_day_from_launch`` output per product into a launch date, review counts and any extras."""
    aggregates = aliased_columns(
        launch_date=truncate_to_second(F.min("first_millis")),
        days_coverage="max(day_from_launch)",
        total_reviews="sum(reviews)",
        reviews_28d=f"sum(if({IS_EARLY}, reviews, 0))",
        future_reviews_28d=f"sum(if({IS_OUTCOME}, reviews, 0))",
    )
    return daily_counts.groupBy(PRODUCT_COL).agg(*aggregates, *extra_aggregates)


def product_launches(reviews: DataFrame) -> DataFrame:
    """Compute ``launch_counts`` from raw reviews, reading only the product and timestamp columns."""
    return launch_counts(with_day_from_launch(product_days(reviews)))


def dataset_end(reviews: DataFrame) -> Column:
    """Return the latest review timestamp as a scalar subquery."""
    return reviews.agg(truncate_to_second(F.max("timestamp"))).scalar()


def launch_dates(reviews: DataFrame) -> DataFrame:
    """Return each product's launch_date and total_reviews in a single aggregation, skipping the daily roll-up."""
    return reviews.groupBy(PRODUCT_COL).agg(
        *aliased_columns(
            launch_date=truncate_to_second(F.min("timestamp")), total_reviews="count(*)"
        )
    )


def day_from_launch() -> Column:
    """Return the number of calendar days from launch_date to the review's timestamp."""
    return calendar_days(F.unix_millis("launch_date"), "timestamp")


def _with_review_dates(reviews: DataFrame) -> DataFrame:
    return reviews.withColumns(
        {
            "review_date": truncate_to_second("timestamp"),
            "day_from_launch": day_from_launch(),
        }
    )


def join_launches(reviews: DataFrame, launches: DataFrame) -> DataFrame:
    """Inner join reviews to ``launches`` on product, and add review_date and day_from_launch."""
    return _with_review_dates(Lookup(launches, PRODUCT_COL).join(reviews))


def reviews_through_day(
    reviews: DataFrame, launches: DataFrame, last_day: int
) -> DataFrame:
    """Return the rows of ``join_launches`` with day_from_launch up to and including ``last_day``."""
    return _with_review_dates(
        Lookup(launches, PRODUCT_COL).join_where(reviews, day_from_launch() <= last_day)
    )


def coverage_stats(reviews: DataFrame) -> DataFrame:
    """Summarise how long each product keeps receiving reviews.

    A product is ``labelable`` if its own reviews reach the end of the outcome window. This introduces
    survivorship bias, so curation instead checks whether the dataset as a whole covers that window.
    """
    launch_date = utc_date(F.unix_millis("launch_date"))
    return product_launches(reviews).select(
        PRODUCT_COL,
        *aliased_columns(
            launch_date=launch_date,
            last_review_date=F.date_add(launch_date, "days_coverage"),
        ),
        "days_coverage",
        "total_reviews",
        "reviews_28d",
        *aliased_columns(
            reviews_future_28d="future_reviews_28d",
            label_window_presence="future_reviews_28d > 0",
            labelable=f"days_coverage >= {LAST_OUTCOME_DAY}",
        ),
    )


def with_review_time(reviews: DataFrame) -> DataFrame:
    """Add review_time, which unlike review_date has millisecond precision."""
    return reviews.withColumn("review_time", F.timestamp_millis("timestamp"))


def product_history(reviews: DataFrame, product_id: str | None) -> DataFrame:
    """Return one product's reviews with review_time and day_from_launch. The filter is pushed down to the scan."""
    history = reviews.filter(F.col(PRODUCT_COL) == F.lit(product_id))
    launch_millis = history.agg(F.min("timestamp")).scalar()
    return with_review_time(history).withColumn(
        "day_from_launch", calendar_days(launch_millis, "timestamp")
    )
