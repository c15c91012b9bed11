"""Test approximate and sampling queries against exact results from DuckDB."""

from collections import Counter

import numpy as np
import pytest

from launchlens.plans import (
    curation,
    inputs_sql,
    launch_features,
    launch_features_sql,
    review_profile,
    sentiment,
)
from launchlens.reports import activity
from launchlens.sources.tables import load_reviews
from tests.support import data_folder, sorted_rows, run_sql


def assert_near_rank(estimate, values, percentile: int, relative_error: float) -> None:
    """Assert that the estimate occurs in ``values`` at a rank within tolerance of the requested percentile."""
    if not len(values):
        assert estimate is None
        return
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert np.abs(
        ranks - len(values) * percentile / 100
    ).min() <= 1 + relative_error * len(values)


def test_quality_report(spark, any_folder):
    index = run_sql(f"FROM {inputs_sql.INDEX}", any_folder).to_pandas()
    retained = index[index["keep_product"]]
    report = curation.curation_quality_report(spark, any_folder).first()
    assert tuple(report)[:5] == pytest.approx(
        (len(index), len(retained), 100 * len(retained) / max(len(index), 1), 0, 0)
    )
    for window, column in (("early", "reviews_28d"), ("future", "future_reviews_28d")):
        assert report[f"{window}_min"] == min(retained[column], default=None)
        for percentile in (50, 95):
            assert_near_rank(
                report[f"{window}_p{percentile}"], retained[column], percentile, 0.0001
            )


def test_review_quantiles(spark, any_folder):
    sql = f"""SELECT helpful_vote, length(concat(title, ' ', text)) AS review_length, day_from_launch
        FROM {inputs_sql.with_launch_dates("reviews")}"""
    exact = run_sql(sql, any_folder)
    rows = review_profile.approx_review_quantiles(spark, any_folder).collect()
    assert len({(row.measure, row.percentile) for row in rows}) == len(rows) == 18
    for row in rows:
        assert row.review_count == len(exact)
        assert_near_rank(row.estimate, exact[row.measure].to_numpy(), row.percentile, 0)


def test_distinct_counts(spark, any_folder):
    sql = """SELECT coalesce(year::VARCHAR, 'all') AS period, count(*) AS a, count(DISTINCT user_id) AS b,
            count(DISTINCT parent_asin) AS c, count(DISTINCT asin) AS d
        FROM (SELECT *, year(epoch_ms(timestamp)) AS year FROM reviews) GROUP BY ROLLUP (year)"""
    exact = {
        period: counts for period, *counts in sorted_rows(run_sql(sql, any_folder))
    }
    estimates = review_profile.approx_yearly_distinct_counts(spark, any_folder)
    actual = {period: counts for period, *counts in estimates.collect()}
    assert actual.keys() == exact.keys()
    for period, (row_count, *distinct_counts) in exact.items():
        assert actual[period][0] == row_count
        assert actual[period][1:] == pytest.approx(distinct_counts, rel=0.03, abs=2)


def test_distinct_estimates_are_invariant_to_duplicates_order_and_partitioning(spark):
    reviews = load_reviews(spark, data_folder("sf0.1"))
    estimates = sorted_rows(
        activity.estimate_distinct_counts(reviews).drop("review_count")
    )
    for modified_df in (
        reviews.union(reviews).repartition(5),
        reviews.coalesce(1).sortWithinPartitions("user_id"),
    ):
        assert (
            sorted_rows(
                activity.estimate_distinct_counts(modified_df).drop("review_count")
            )
            == estimates
        )
    user_counts = {period: count for period, count, *_ in estimates}
    assert user_counts["all"] == pytest.approx(
        reviews.select("user_id").distinct().count(), rel=0.03
    )


def test_stratified_split_assigns_each_retained_product_once(spark, any_folder):
    labels = run_sql(
        f"SELECT parent_asin, success_label FROM ({launch_features_sql.SUCCESS_LABELS})",
        any_folder,
    )
    split = launch_features.stratified_split(spark, any_folder)
    assert sorted_rows(
        split.where("split IN ('train', 'validation', 'test')").drop("split")
    ) == sorted_rows(labels)


def test_early_review_sample_matches_population_distribution(spark):
    folder = data_folder("sf0.1")
    sample = sentiment.early_review_sample(spark, folder)
    population = sorted_rows(
        run_sql(
            f"SELECT {', '.join(sample.columns)} FROM {inputs_sql.EARLY_REVIEWS}",
            folder,
        )
    )
    sample_rows = sorted_rows(sample)
    assert len(sample_rows) == 5_000 and not Counter(sample_rows) - Counter(population)
    for col_idx in map(sample.columns.index, ("parent_asin", "day_from_launch")):
        sample_counts, population_counts = (
            Counter(row[col_idx] for row in rows) for rows in (sample_rows, population)
        )
        assert (
            max(
                abs(sample_counts[key] / 5_000 - count / len(population))
                for key, count in population_counts.items()
            )
            < 0.03
        )


def test_overall_distinct_estimate_is_as_precise_as_yearly_estimate(spark):
    ids = spark.range(225_600_000, 225_700_000)
    reviews = ids.selectExpr(
        "concat('U', id) AS user_id",
        "'p' AS parent_asin",
        "'v' AS asin",
        "0L AS timestamp",
    )
    yearly, overall = (
        activity.estimate_distinct_counts(reviews).orderBy("period").collect()
    )
    assert yearly.reviewers == overall.reviewers == pytest.approx(100_000, rel=0.02)
