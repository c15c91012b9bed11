"""Test boundary conditions of the launch windows and labels on small sets of synthetic reviews."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from launchlens.config import LaunchRules
from launchlens.functions import epoch
from launchlens.functions.numeric import divide_half_even
from launchlens.operators import curation, launch_features, variants
from launchlens.operators.sentiment import SentimentScorer
from launchlens.sources import schemas
from tests.support import LEXICON, assert_same_rows, make_df, to_epoch_millis, review

LATE_REVIEW = review("other", 500)


def collect_by_product(df) -> dict:
    return {row.parent_asin: row for row in df.collect()}


@pytest.fixture(scope="module")
def scorer(spark):
    return SentimentScorer(make_df(spark, LEXICON, schemas.LEXICON))


def test_to_millis_converts_known_units_and_rejects_unknown(spark):
    timestamps = {
        "s": 1588687728,
        "ms": 1588687728923,
        "us": 1588687728923999,
        "ns": 1588687728923999999,
    }
    converted = [
        epoch.to_millis(F.lit(value).cast("long"), unit)
        for unit, value in timestamps.items()
    ]
    row = spark.range(1).select(*converted).first()
    assert list(row) == [1588687728000, 1588687728923, 1588687728923, 1588687728923]
    with pytest.raises(ValueError, match="Unknown epoch unit"):
        epoch.to_millis("timestamp", "days")


def test_crossing_midnight_counts_as_calendar_day_but_not_elapsed_day(spark):
    timestamps = F.lit(to_epoch_millis("2020-01-01T23:50")), F.lit(
        to_epoch_millis("2020-01-02T00:10")
    )
    days = (
        epoch.calendar_days(*timestamps),
        epoch.elapsed_days(*timestamps),
        epoch.utc_date(F.lit(-1)),
    )
    row = spark.range(1).select(*days).first()
    assert list(row) == [1, 0, dt.date(1969, 12, 31)]


def test_exact_halves_round_to_even(spark):
    quotients = [
        divide_half_even(F.lit(a), F.lit(b), 2)
        for a, b in [(1, 8), (3, 8), (107, 40), (2, 3), (1, 3)]
    ]
    assert list(spark.range(1).select(*quotients).first()) == [
        0.12,
        0.38,
        2.68,
        0.67,
        0.33,
    ]


def test_launch_later_on_cutoff_day_is_observable_only_when_configured(spark):
    launches = {"midnight": "2019-01-01T00:00:00.999", "morning": "2019-01-01T10:00"}
    reviews = make_df(
        spark,
        [
            review("other", 55.9),
            *(review(name, 0, start) for name, start in launches.items()),
        ],
    )
    strict_index = collect_by_product(curation.product_index(reviews))
    assert (
        strict_index["midnight"].observable_55d
        and strict_index["midnight"].low_traction_flag == 1
    )
    assert (
        not strict_index["morning"].observable_55d
        and strict_index["morning"].traction_flag is None
    )
    lenient_rules = LaunchRules(min_early_reviews=1, observe_whole_cutoff_day=True)
    assert collect_by_product(curation.product_index(reviews, lenient_rules))[
        "morning"
    ].keep_product


def test_label_boundary_conditions(spark):
    cases = {
        "drifts half a star": (
            [4.0, 4.0, 5.0],
            [4.0, 4.0, 4.0, 4.0, 4.0, 3.0],
            (1, 1, 1),
        ),
        "drifts further": ([5.0, 5.0, 5.0], [4.0], (1, 0, 0)),
        "exactly 3.5": ([3.0, 4.0, 4.0], [3.0, 4.0], (1, 1, 0)),
        "falls silent": ([5.0, 5.0, 5.0], [], (0, 0, 0)),
        "not a number": ([5.0, 5.0, 5.0], [math.nan], (1, 0, 0)),
    }
    reviews = [review(name, 56) for name in cases]
    for name, (early, future, _) in cases.items():
        reviews += [
            review(name, day, rating=rating) for day, rating in zip((0, 1, 27.9), early)
        ]
        reviews += [
            review(name, (28, 55.9)[i % 2], rating=rating)
            for i, rating in enumerate(future)
        ]
    features = collect_by_product(
        launch_features.rating_features(make_df(spark, reviews))
    )
    flags = {
        name: (row.traction_label, row.rating_stability, row.success_label)
        for name, row in features.items()
    }
    assert flags == {name: expected for name, (_, _, expected) in cases.items()}


def test_features_of_degenerate_products(spark, scorer):
    reviews = [
        LATE_REVIEW,
        *(
            review("one day", rating=rating, text="good")
            for rating in (1.0, 5.0, None, 4.5)
        ),
    ]
    reviews += [review("unrated", day, rating=None) for day in range(3)]
    features = collect_by_product(
        launch_features.labelled_products(make_df(spark, reviews), scorer)
    )
    one_day = features["one day"]
    unrated = features["unrated"]
    assert (
        one_day.rating_slope_28d,
        one_day.sentiment_std_28d,
        one_day.rating_trend_enough_reviews,
    ) == (0, 0, 1)
    assert (one_day.share_1star_28d, one_day.low_star_share_28d) == (1 / 3, 1 / 4)
    assert (
        unrated.avg_rating_28d,
        unrated.div_rating_28d,
        unrated.rating_slope_28d,
    ) == (None, None, 0)


def test_future_reviews_do_not_leak_into_features(spark, scorer):
    early = [
        LATE_REVIEW,
        *(
            review("p", day, rating=day % 5 + 1.0, text="very good")
            for day in (0, 3, 9, 27)
        ),
    ]
    future = [
        review("p", day, rating=1.0, text="awful", helpful_vote=50)
        for day in (28, 55, 56, 300)
    ]
    early_only_df, with_future_df = (
        launch_features.labelled_products(make_df(spark, rows), scorer).select(
            *launch_features.FEATURES
        )
        for rows in (early, future + early[::-1])
    )
    assert early_only_df.collect() == with_future_df.collect()


def test_daily_and_per_review_aggregations_produce_same_features(
    spark, odd_folder, scorer
):
    reviews = spark.read.parquet(f"{odd_folder}/reviews.parquet")
    daily_agg_features = launch_features.rating_features(reviews)
    assert_same_rows(
        launch_features.labelled_products(reviews, scorer).select(
            *daily_agg_features.columns
        ),
        daily_agg_features,
    )


def test_variant_window_starts_in_2013_and_ends_with_day_90(spark):
    reviews = [review("new", day, "2013-01-01") for day in (0, 90.999, 91)]
    reviews += [review("old", day, "2012-12-31T23:59:59.999") for day in (0, 1)]
    window_reviews = variants.window_reviews(make_df(spark, reviews))
    assert sorted(window_reviews.select("asin", "day").collect()) == [
        ("new", 0),
        ("new", 90),
    ]


def test_quality_report_detects_duplicate_keys_and_orphan_reviews(spark):
    reviews = make_df(
        spark, [LATE_REVIEW, *(review(name, day) for name in "ab" for day in range(4))]
    )
    index = curation.product_index(reviews)
    invalid_index = index.filter("parent_asin != 'a'").union(
        index.filter("parent_asin = 'other'")
    )
    report = curation.quality_report(
        invalid_index, curation.kept_reviews(reviews, index)
    ).first()
    assert (report.duplicate_keys, report.orphan_reviews) == (1, 4)
