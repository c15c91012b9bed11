"""Test the generic operators on small synthetic datasets against plain Python results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from launchlens.operators import evaluation, joins, ordering, statistics, summaries
from launchlens.operators.joins import Lookup, get_broadcast_threshold
from launchlens.operators.pages import store_vocabulary
from launchlens.runtime import session_settings
from tests.support import LARGE_DATA_CONFIG, assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, of which a third are duplicates of one row and a few have a null key."""
    key = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1000 > 1 THEN string(id % 1000) END"
    )
    return spark.range(0, 30_000, 1, 16).select(
        key.alias("key"), F.expr("if(id % 3 = 0, 0, id) AS payload")
    )


@pytest.fixture
def key_table(spark):
    return spark.createDataFrame(
        [("hot", 1), ("2", 2), ("unused", 3)], "key string, note int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(skewed, key_table, either_route, how):
    assert_same_rows(
        Lookup(key_table, "key").join(skewed, how), skewed.join(key_table, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed, key_table):
    with session_settings(
        spark, {**LARGE_DATA_CONFIG, "spark.sql.shuffle.partitions": "64"}
    ):
        joined_df = Lookup(key_table, "key").join(skewed, "left")
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < 3_000


@pytest.mark.parametrize("max_hot_row_bytes", [joins.MAX_HOT_ROW_BYTES, 0])
def test_join_where_matches_filtered_plain_join(
    skewed, key_table, either_route, monkeypatch, max_hot_row_bytes
):
    monkeypatch.setattr(joins, "MAX_HOT_ROW_BYTES", max_hot_row_bytes)
    condition = F.expr("payload < note * 5000")
    joined_df = Lookup(key_table, "key").join_where(skewed, condition)
    assert_same_rows(joined_df, skewed.join(key_table, "key").filter(condition))


def test_join_where_filters_hot_key_rows_before_shuffle(
    spark, skewed, key_table, monkeypatch
):
    shuffled_rows = []
    original_sliced_join = Lookup._sliced_join

    def spy_sliced_join(lookup, df, *args):
        shuffled_rows.extend(df.collect())
        return original_sliced_join(lookup, df, *args)

    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 4)
    monkeypatch.setattr(Lookup, "_sliced_join", spy_sliced_join)
    with session_settings(spark, LARGE_DATA_CONFIG):
        rows = Lookup(key_table, "key").join_where(skewed, F.col("note") > 1).collect()
    assert Counter(row.key for row in rows) == {"2": 20}
    assert shuffled_rows and all(row.key != "hot" for row in shuffled_rows)


def test_large_lookup_fits_broadcast_when_filtered_to_batch_keys(spark):
    lookup_df = spark.range(10_000).selectExpr("id", "-id AS note")
    batch_df = spark.range(9_998, 10_002)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64KB"}):
        full_lookup = Lookup(lookup_df, "id")
        filtered_lookup = full_lookup.narrowed_to(batch_df)
        assert filtered_lookup.fits_broadcast and not full_lookup.fits_broadcast
        for lookup in (full_lookup, filtered_lookup):
            assert_same_rows(
                lookup.join(batch_df, "left"), batch_df.join(lookup_df, "id", "left")
            )


def test_lookup_respects_session_broadcast_threshold(spark):
    wide_df = spark.range(100).selectExpr("id", "repeat('x', 1000) AS text")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64KB"}):
        assert get_broadcast_threshold(spark) == 65_536
        assert Lookup(wide_df.drop("text"), "id").fits_broadcast
        assert not Lookup(wide_df, "id").fits_broadcast


def test_describe_is_exact_per_group(spark, either_route):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.normal(size=501),
        "tied": rng.integers(0, 3, 400),
        None: 1e6 + rng.random(50),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [("tied", None), ("void", None)]
    quantiles = {
        f"q{i}": quantile
        for i, quantile in enumerate([0.0, 0.05, 0.38, 0.5, 0.999, 1.0])
    }
    summary_df = ordering.describe(
        spark.createDataFrame(rows, "name string, x double"), "x", quantiles, ["name"]
    )
    stats = {row.name: row for row in summary_df.collect()}
    for name, values in groups.items():
        expected = [
            len(values),
            values.mean(),
            values.std(ddof=1),
            *np.quantile(values, list(quantiles.values())),
        ]
        actual = [
            stats[name][column] for column in ("filled", "mean", "std", *quantiles)
        ]
        assert actual == pytest.approx(expected, rel=1e-9)
    assert (
        stats["void"].rows,
        stats["void"].filled,
        stats["void"].std,
        stats["void"].q3,
    ) == (1, 0, None, None)


def test_with_position_assigns_row_numbers_per_group(spark, either_route):
    df = spark.range(1_000).selectExpr(
        "id", "id % 3 AS part", "id * 7919 % 13 AS score"
    )
    ranked_rows = ordering.with_position(
        df, [F.desc("score"), "id"], "place", ["part"]
    ).collect()
    for part in range(3):
        sorted_rows = sorted(
            (row for row in ranked_rows if row.part == part),
            key=lambda row: (-row.score, row.id),
        )
        assert [row.place for row in sorted_rows] == list(
            range(1, len(sorted_rows) + 1)
        )


def test_running_totals_span_batches_and_partitions_but_reset_per_group(
    spark, either_route
):
    groups = [(None, None), (None, "a"), ("a", None), ("a", "a")]
    rows = [
        (*group, n, n % 7 or None, 2**53 + n, n / 4)
        for group in groups
        for n in range(50)
    ]
    rows[0] = (*rows[0][:-1], 1e300)
    df = spark.createDataFrame(
        rows, "one string, other string, n int, gappy int, huge long, real double"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "6"}):
        totals_df = ordering.running_totals(
            df, ["n"], ["gappy", "huge", "real"], ["one", "other"]
        )
        actual_rows = totals_df.filter("n % 3 = 0").collect()
    assert len(actual_rows) == 4 * 17
    for row in actual_rows:
        for index, column in enumerate(["gappy", "huge", "real"], 3):
            weights = [
                input_row[index] or 0 for input_row in rows if input_row[:2] == row[:2]
            ]
            assert (row[f"{column}_before"], row[f"{column}_total"]) == (
                sum(weights[: row.n]),
                sum(weights),
            )


def test_histogram_of_constant_column_pads_range_by_half_a_unit(spark):
    segments = {"all": (F.lit(True), 4), "none": (F.col("x") > 7, 3)}
    bins = (
        summaries.histograms(spark.range(3).selectExpr("7L AS x"), "x", segments)
        .orderBy("bin")
        .collect()
    )
    assert [tuple(row)[1:] for row in bins] == [
        (0, 6.5, 6.75, 0),
        (1, 6.75, 7, 0),
        (2, 7, 7.25, 3),
        (3, 7.25, 7.5, 0),
    ]


def test_auc_treats_tied_scores_as_one_threshold(spark, either_route):
    rows = [
        ("m", 0.9, 1),
        ("m", 0.8, 0),
        ("m", 0.7, 1),
        ("m", 0.7, 0),
        ("m", 0.6, 1),
        ("m", None, 0),
    ]
    df = spark.createDataFrame(rows, "model string, score double, success_label int")
    auc_df = evaluation.areas_under_curves(
        df, summaries.label_rows(spark, model=["absent", "m"])
    ).orderBy("model")
    absent_row, present_row = auc_df.collect()
    assert tuple(absent_row) == ("absent", 0, 0, None, None, None)
    assert (present_row.pr_auc, present_row.roc_auc) == pytest.approx((0.7, 5.5 / 9))


def test_metrics_at_k_are_exact_for_large_k(spark, either_route):
    df = spark.range(3_000).selectExpr(
        "'m' model", "id parent_asin", "-id score", "int(id % 4 = 0) success_label"
    )
    at_k = evaluation.metrics_at_k(
        df, summaries.label_rows(spark, model=["m"]), [1, 2_001, 9_000]
    )
    assert sorted(at_k.select("k", "k_used", "hits").collect()) == [
        (1, 1, 1),
        (2_001, 2_001, 501),
        (9_000, 3_000, 750),
    ]


def test_rank_sum_test_matches_textbook_example(spark):
    rows = [(value, 1) for value in (19, 22, 16, 29, 24)] + [
        (value, 0) for value in (20, 11, 17, 12)
    ]
    df = spark.createDataFrame(rows, "age int, success_label int")
    result = statistics.rank_sum_test(df, "age").first()
    assert (result.u, result.median_success, result.median_other) == (17, 22, 14.5)
    assert result.p_value == pytest.approx(0.1113469, abs=1e-7)
    all_tied = statistics.rank_sum_test(df, F.lit(1.0)).first()
    assert (all_tied.u, all_tied.z, all_tied.p_value) == (10, None, None)


@pytest.mark.parametrize(
    ("stores", "expected"),
    [
        ([], ()),
        (["b", "a"], ("a", "b")),
        (["b", "a", None], ("Unknown", "a", "b")),
        (["c", "c", "b", "a"], ("Unknown", "a", "c")),
        (["Other", "a"], ("Unknown", "a")),
        ([None, None, None, "", "a"], ("", "Unknown", "a")),
    ],
)
def test_store_vocabulary_includes_unknown_category_only_when_used(
    spark, stores, expected
):
    pages_df = spark.createDataFrame([(store,) for store in stores], "store string")
    assert store_vocabulary(pages_df, top=2).values == expected


def test_correlations_are_numerically_stable_on_nearly_constant_columns(spark):
    points = [
        (1e9 + x, 1e9 + y, weight)
        for x, y, weight in [(0, 0, 1), (1, 2, 2), (2, 1, 1), (3, 5, 3)]
    ]
    df, (xs, ys, weights) = spark.createDataFrame(
        points, "x double, y double, n int"
    ), zip(*points)
    actual = df.agg(
        statistics.pearson("x", "y"), statistics.weighted_pearson(df, "x", "y", "n")
    ).first()
    repeated = np.repeat(xs, weights), np.repeat(ys, weights)
    assert tuple(actual) == pytest.approx(
        (np.corrcoef(xs, ys)[0, 1], np.corrcoef(*repeated)[0, 1])
    )
