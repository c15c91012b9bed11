"""Test reports against hand-calculated expected values on small synthetic review and product metadata datasets."""

import pytest

from launchlens.plans import (
    baselines,
    catalog,
    curation,
    feasibility,
    launch_features,
    modelling,
    review_profile,
    variants,
)
from tests.support import review, write_tables


def make_launch_reviews(
    product: str,
    early_ratings: list,
    outcome_ratings: list = (),
    start: str = "2019-01-01",
    **fields,
) -> list[dict]:
    """Build one review per day, with early ratings starting on day 0 and outcome ratings on day 30."""
    daily_ratings = [*enumerate(early_ratings), *enumerate(outcome_ratings, 30)]
    return [
        review(product, day, start, rating=rating, **fields)
        for day, rating in daily_ratings
    ]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write sample review and product metadata tables and return their directory.

    Three products pass curation, of which only 'hit' is labelled successful.
    'sparse' has too few reviews and 'young' launched too recently to be observable.
    """
    reviews = [
        *make_launch_reviews("hit", [5.0, 4.0, 5.0, 4.0, 4.5], [4.0, 5.0], text="good"),
        *make_launch_reviews("fades", [4.0, 4.0, 5.0], [1.0], text="bad"),
        *make_launch_reviews("silent", [None, None, None], start="2020-06-01"),
        *make_launch_reviews("sparse", [5.0, 5.0], start="2020-06-01"),
        *make_launch_reviews(
            "young", [3.0, 3.0, 3.0], start="2021-01-01", text="great"
        ),
        # The data ends on 2021-01-03, so the trailing 28-day window starts on 2020-12-07.
        review("hit", 0, "2020-12-06T23:59:59", rating=1.0),
        review("hit", 0, "2020-12-07", rating=2.0, text="awful"),
    ]
    product_meta = [
        {
            "parent_asin": "hit",
            "store": "b",
            "price": 5.0,
            "details": {"Brand": "Acme"},
        },
        {"parent_asin": "fades", "store": "b", "price": 5.01},
        {"parent_asin": "silent", "store": "a", "price": float("nan")},
        {"parent_asin": "sparse", "store": "a"},
        {"parent_asin": "unreviewed", "store": None},
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"), reviews=reviews, product_meta=product_meta
    )


def table(df, key: str | tuple, *columns: str) -> dict:
    def get_key(row):
        return row[key] if isinstance(key, str) else tuple(row[name] for name in key)

    return {
        get_key(row): pytest.approx(tuple(row[name] for name in columns))
        for row in df.collect()
    }


def test_curation_funnel_and_unobservable_products(spark, shop):
    assert table(
        feasibility.curation_funnel(spark, shop),
        "stage",
        "products",
        "pct_low_traction",
    ) == {
        "reviewed": (5, 50),
        "observable": (4, 50),
        "eligible": (4, 100 / 3),
        "kept": (3, 100 / 3),
    }
    assert table(
        curation.unobservable_products(spark, shop), "parent_asin", "days_observed"
    ) == {"young": (2,)}


def test_label_rates_by_cohort_and_by_rating_and_sentiment(spark, shop):
    cohorts_df = launch_features.label_prevalence_by_cohort(spark, shop)
    assert table(
        cohorts_df,
        ("launch_year", "min_reviews"),
        "products",
        "traction_rate",
        "success_rate",
    ) == {
        (2019, 3): (2, 1, 0.5),
        (2019, 5): (1, 1, 1),
        (2020, 3): (1, 0, 0),
    }
    assert table(
        baselines.rating_sentiment_grid(spark, shop),
        ("rating_from", "polarity"),
        "success_rate",
    ) == {
        (4.5, "positive"): (1,),
        (4.0, "negative"): (0,),
        (None, "neutral"): (0,),
    }


def test_model_table_null_counts(spark, shop):
    null_counts = table(
        launch_features.model_table_null_profile(spark, shop),
        "column_name",
        "missing_count",
    )
    assert [
        null_counts[name]
        for name in ("reviews_28d", "avg_rating_28d", "future_avg_rating")
    ] == [(0,), (1,), (1,)]


def test_store_sizes_and_success_by_price_bucket(spark, shop):
    stores = table(
        catalog.largest_stores(spark, shop),
        "store",
        "store_rank",
        "products",
        "pct_of_products",
    )
    assert stores == {"a": (1, 2, 40), "b": (2, 2, 40)}
    assert table(
        catalog.store_size_histogram(spark, shop).filter("stores > 0"), "bin", "stores"
    ) == {0: (1,), 49: (1,)}
    price_buckets = table(
        catalog.success_by_price_bucket(spark, shop),
        "price_bucket",
        "max_price",
        "success_rate",
    )
    assert price_buckets == {0: (5.0, 1), 1: (5.01, 0), None: (None, 0)}


def test_product_health(spark, shop):
    health_df = modelling.build_product_health_table(spark, shop)
    columns = [
        "stage",
        "success_label",
        "recent_reviews",
        "early_rating",
        "recent_rating",
        "recent_sentiment",
        "price",
    ]
    assert table(health_df, "parent_asin", *columns) == {
        "hit": ("labelled", 1, 1, 4.5, 2.0, -0.4588, 5.0),
        "fades": ("labelled", 0, 0, 13 / 3, None, None, 5.01),
        "silent": ("labelled", 0, 0, None, None, None, None),
        "sparse": ("sparse", None, 0, 5.0, None, None, None),
        "young": ("pending", None, 3, 3.0, 3.0, 0.6249, None),
    }
    assert [row.parent_asin for row in health_df.filter("score IS NULL").collect()] == [
        "sparse"
    ]


def test_detail_values_with_fewer_than_ten_products_are_grouped_as_other(
    spark, tmp_path
):
    forms = [*["gel"] * 10, *["wax"] * 9, "", None]
    product_meta = [
        {"parent_asin": f"{form} {n}", "details": {"Form": form}}
        for n, form in enumerate(forms)
    ]
    groups_df = catalog.detail_value_groups(
        spark, write_tables(tmp_path, product_meta=product_meta)
    )
    assert dict(groups_df.groupBy("value_group").count().collect()) == {
        "gel": 10,
        "Other": 9,
        "Unknown": 2,
    }


def test_one_hot_encoding_enforces_configurable_max_categories(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        product_meta=[{"parent_asin": name, "main_category": name} for name in "abc"],
    )
    with pytest.raises(ValueError, match="max_categories"):
        catalog.meta_one_hot_encoding(spark, data_dir, max_categories=2)
    assert catalog.meta_one_hot_encoding(
        spark, data_dir, max_categories=3
    ).first().category_flags == [1, 0, 0]


def test_reviewer_activity_bucket_boundaries(spark, tmp_path):
    review_counts = (1, 2, 3, 5, 6, 10, 11, 20, 21, 50, 51, 100, 101)
    data_dir = write_tables(
        tmp_path,
        reviews=[review("p", user_id=f"u{n}") for n in review_counts for _ in range(n)],
    )
    actual = dict(
        review_profile.reviewer_activity_buckets(spark, data_dir)
        .select("bucket", "reviewers")
        .collect()
    )
    assert actual == {
        "1": 1,
        "2": 1,
        "3-5": 2,
        "6-10": 2,
        "11-20": 2,
        "21-50": 2,
        "51-100": 2,
        "101+": 1,
    }


def test_review_age_bucket_boundaries_exclude_age_zero(spark, tmp_path):
    ages = (0, 1, 10, 11, 30, 31, 90, 91, 180, 181, 365, 366, 730, 731, 731)
    data_dir = write_tables(
        tmp_path, reviews=[review("p", -age, helpful_vote=age) for age in ages]
    )
    actual = dict(
        review_profile.helpful_by_review_age(spark, data_dir)
        .select("age_bucket", "helpful_mean")
        .collect()
    )
    assert list(map(actual.get, ("1-10", "11-30", "31-90", "91-180"))) == [
        5.5,
        20.5,
        60.5,
        135.5,
    ]
    assert list(map(actual.get, ("181-365", "366-730", "731-20000"))) == [273, 548, 731]


def test_niche_threshold_is_inclusive_upper_quartile_of_low_tier(spark, tmp_path):
    counts_and_ratings = {
        "a": (3, 1.0),
        "b": (3, 2.0),
        "c": (4, 3.0),
        "tie": (9, 4.0),
        "top": (3, 5.0),
    }
    counts_and_ratings |= {"few": (2, 5.0), "mass": (10, 4.0), "flop": (10, 3.0)}
    reviews = [
        row
        for name, (count, rating) in counts_and_ratings.items()
        for row in make_launch_reviews(name, [rating] * count)
    ]
    data_dir = write_tables(tmp_path, reviews=reviews)
    successful_df = variants.variant_success_tiers(spark, data_dir).filter(
        "is_successful = 1"
    )
    assert dict(successful_df.select("asin", "label").collect()) == {
        "tie": "Niche",
        "top": "Niche",
        "mass": "High Engagement",
    }
    distribution = table(
        variants.variant_count_distribution(spark, data_dir),
        "review_count_90d",
        "variants",
        "cumulative_pct",
    )
    assert distribution == {
        2: (1, 12.5),
        3: (3, 50),
        4: (1, 62.5),
        9: (1, 75),
        10: (2, 100),
    }


def test_one_star_title_ratings_and_helpful_vote_counts(spark, tmp_path):
    rows = [
        ("One Star", 1.0, 0),
        ("one-star!", 1.0, 0),
        ("just one star", 5.0, 0),
        ("someone started", 1.0, 7),
    ]
    reviews = [
        review("p", title=title, rating=rating, helpful_vote=votes)
        for title, rating, votes in rows
    ]
    data_dir = write_tables(tmp_path, reviews=reviews)
    title_counts = table(
        review_profile.one_star_title_ratings(spark, data_dir),
        ("is_strict", "rating"),
        "review_count",
    )
    assert title_counts == {(True, 1.0): (2,), (False, 5.0): (1,)}
    vote_distribution = table(
        review_profile.helpful_vote_counts(spark, data_dir),
        "helpful_vote",
        "pct",
        "cumulative_pct",
    )
    assert vote_distribution == {0: (75, 75), 7: (25, 100)}


def test_line_quality_counts_each_line_in_exactly_one_category(spark, tmp_path):
    lines = [
        '{"parent_asin": "a", "timestamp": 1}',
        " ",
        "",
        '{"cut',
        "[]",
        "5",
        '{"parent_asin": "a"}',
    ]
    dump_lines = [
        {"line_id": line_id, "file_name": "A.jsonl", "line": line}
        for line_id, line in enumerate(lines)
    ]
    [row] = curation.dump_line_quality(
        spark, write_tables(tmp_path, dump_lines=dump_lines)
    ).collect()
    assert (row.lines, row.usable, row.blank, row.malformed, row.incomplete) == (
        7,
        1,
        2,
        3,
        1,
    )


def test_reviewer_profile_for_default_explicit_and_unknown_user(spark, tmp_path):
    user_b_ratings = [
        ("p", "p1", 1.0),
        ("p", "p2", 5.0),
        ("q", "q1", None),
        ("q", "q1", float("nan")),
    ]
    reviews = [
        review(product, asin=variant, rating=rating, user_id="b")
        for product, variant, rating in user_b_ratings
    ]
    reviews += [
        *(review("p", user_id="c") for _ in range(4)),
        review("p", user_id="a"),
        review("p", user_id="B"),
    ]
    data_dir = write_tables(tmp_path, reviews=reviews)
    [top_reviewer_profile] = review_profile.chosen_reviewer_profile(
        spark, data_dir
    ).collect()
    assert top_reviewer_profile == pytest.approx(
        ("b", 4, 40, 3, 2, 1, 2, 1.2, 2, 3, 4, 4.4, 4.8, 4.96)
    )
    assert review_profile.chosen_reviewer_profile(spark, data_dir, "a").collect() == [
        ("a", 1, 10, 1, 1, 0, 0, *[5] * 7)
    ]
    assert (
        review_profile.chosen_reviewer_profile(spark, data_dir, "nobody").collect()
        == []
    )
