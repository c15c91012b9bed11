"""Tests comparing the Bloom filter join with a regular join."""

from collections.abc import Iterator

import pytest

from launchlens.llm.rare_keys import MAX_BLOCKS, bloom_filter_join, split_by_filter
from launchlens.runtime import session_settings
from tests.support import LARGE_DATA_CONFIG, assert_same_rows


@pytest.fixture(autouse=True)
def without_broadcasts(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.mark.parametrize(
    ("how", "max_blocks"),
    [("left", MAX_BLOCKS), ("anti", MAX_BLOCKS), ("left", 5), ("anti", 1)],
)
def test_join_is_exact_regardless_of_filter_saturation(spark, how, max_blocks):
    left_df = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 1 THEN id % 1000 END AS key"
    )
    right_df = spark.range(0, 700, 7).selectExpr(
        "nullif(id, 14) AS key", "struct(nullif(id, 7) AS id) AS found"
    )
    assert_same_rows(
        bloom_filter_join(left_df, right_df, "key", how, max_blocks),
        left_df.join(right_df, "key", how),
    )


def test_filter_rules_out_nearly_all_unmatched_rows_without_shuffle(spark, capsys):
    df = spark.range(50_000).selectExpr("id", "unhex(md5(string(id))) AS key")
    candidates_df, unmatched_df = split_by_filter(
        df, df.filter("id < 1000"), "key", blocks=250
    )
    assert (
        unmatched_df.filter("id < 1000").isEmpty()
        and candidates_df.count() < 1000 + 0.01 * 49_000
    )
    unmatched_df.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and plan.count("md5(") == 1


def test_empty_tables(spark):
    nonempty_df = spark.range(3)
    empty_df = spark.range(0)
    assert_same_rows(
        bloom_filter_join(nonempty_df, empty_df, "id", "anti"), nonempty_df
    )
    assert bloom_filter_join(empty_df, nonempty_df, "id", "left").isEmpty()


def test_rejects_join_type_that_drops_unmatched_rows(spark):
    with pytest.raises(ValueError, match="inner"):
        bloom_filter_join(spark.range(3), spark.range(3), "id", "inner")
