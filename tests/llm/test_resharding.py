"""Tests that transfer plans meet their lower bounds and that resharding preserves the input rows."""

import itertools
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from launchlens.llm import queries
from launchlens.llm.resharding import document_size, read_shards, reshard
from launchlens.llm.shard_transfers import Arc, min_cost_max_flow, plan_transfers
from launchlens.runtime import session_settings
from tests.llm.support import documents, prose, read_table_rows, with_clashing_columns
from tests.support import LARGE_DATA_CONFIG, assert_same_rows, data_folder

SIZES = st.lists(st.integers(0, 50), min_size=1, max_size=7)
ARCS = st.builds(
    Arc, st.integers(0, 3), st.integers(0, 3), st.integers(0, 2), st.integers(0, 5)
)


@given(st.lists(ARCS, max_size=7))
@settings(deadline=None, database=None)
def test_min_cost_max_flow_matches_brute_force(arcs):
    def score_flow(flows) -> tuple[int, int] | None:
        balance = Counter()
        for arc, flow in zip(arcs, flows):
            balance[arc.tail] -= flow
            balance[arc.head] += flow
        cost = sum(arc.cost * flow for arc, flow in zip(arcs, flows))
        return None if balance[1] or balance[2] else (balance[3], -cost)

    candidate_flows = itertools.product(*(range(arc.capacity + 1) for arc in arcs))
    assert score_flow(min_cost_max_flow(arcs, 0, 3)) == max(
        filter(None, map(score_flow, candidate_flows))
    )


@given(SIZES, SIZES)
@settings(deadline=None, database=None)
def test_plan_minimizes_total_and_cross_zone_bytes_moved(sizes, capacities):
    capacities[0] += max(sum(sizes) - sum(capacities), 0)
    zones = {shard: "ab"[shard % 2] for shard in range(7)}
    transfers = plan_transfers(dict(enumerate(sizes)), capacities, zones)
    assert [
        sum(t.size for t in transfers if t.source == shard)
        for shard in range(len(sizes))
    ] == sizes
    assert all(
        sum(t.size for t in transfers if t.target == shard) <= capacity
        for shard, capacity in enumerate(capacities)
    )
    assert sum(t.size for t in transfers if t.source == t.target) == sum(
        map(min, sizes, capacities)
    )
    overflow = sum(
        max(sum(sizes[zone::2]) - sum(capacities[zone::2]), 0) for zone in (0, 1)
    )
    assert (
        sum(t.size for t in transfers if zones[t.source] != zones[t.target]) == overflow
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="hold 9 bytes"):
        plan_transfers({0: 10}, [4, 5])


def shard_sizes(sharded_df) -> list[int]:
    """Assert that each shard's slots are contiguous from zero, then return the shard sizes in bytes."""
    rows = sharded_df.select("shard", "slot", document_size().alias("size")).toPandas()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard")["slot"]
    )
    return rows.groupby("shard")["size"].sum().tolist()


def test_rewrites_only_donor_shards_and_supports_repeated_resharding(
    spark, tmp_path, either_route
):
    input_path, first_output, second_output = (
        str(tmp_path / name) for name in ("old table", "first", "second")
    )
    for shard, count in enumerate((900, 100, 200)):
        rows = [(1000 * shard + n, "x" * (n % 100)) for n in range(count)]
        documents(spark, rows).coalesce(1).write.parquet(f"{input_path}/part{shard}")
    original_df = read_shards(spark, input_path)

    reshard(spark, input_path, first_output, 3)
    rebalanced_df = read_shards(spark, first_output)
    assert shard_sizes(rebalanced_df) == pytest.approx([26_200] * 3, abs=115)
    assert sum("old%20table" in path for path in rebalanced_df.inputFiles()) == 2
    assert_same_rows(
        rebalanced_df.where("doc_id >= 1000"), original_df.where("doc_id >= 1000")
    )

    transfers = reshard(spark, first_output, second_output, 4)
    expanded_df = read_shards(spark, second_output)
    assert {t.target for t in transfers if t.source != t.target} == {3}
    assert shard_sizes(expanded_df) == pytest.approx([19_650] * 4, abs=115)
    assert (
        expanded_df.where("shard < 3")
        .join(rebalanced_df, ["doc_id", "shard"], "anti")
        .isEmpty()
    )
    assert_same_rows(
        expanded_df.select("doc_id", "text"), original_df.select("doc_id", "text")
    )
    with pytest.raises(AnalysisException, match="already exists"):
        reshard(spark, input_path, first_output, 3)


def test_texts_are_not_shuffled_regardless_of_broadcast_threshold(spark, tmp_path):
    input_path = str(tmp_path / "old")
    output_path = str(tmp_path / "new")
    documents(spark, [(n, "x" * (n % 100)) for n in range(2000)]).coalesce(
        1
    ).write.parquet(input_path)
    with session_settings(spark, LARGE_DATA_CONFIG):
        reshard(spark, input_path, output_path, 4)
        sharded_df = read_shards(spark, output_path)
        assert (
            "Exchange hashpartitioning"
            not in sharded_df._jdf.queryExecution().executedPlan().toString()
        )
    # With a shuffle, every task would have written one file per shard.
    assert len(sharded_df.inputFiles()) == 4 and sharded_df.count() == 2000


@pytest.mark.parametrize("first_long", [0, 10_000, 19_940])
def test_balances_consecutive_long_texts_across_shards(spark, tmp_path, first_long):
    input_path = str(tmp_path / "old")
    output_path = str(tmp_path / "new")
    rows = [
        (n, "x" * (20_000 if 0 <= n - first_long < 60 else 4)) for n in range(20_000)
    ]
    documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id").write.parquet(
        input_path
    )
    reshard(spark, input_path, output_path, 4)
    sharded_df = read_shards(spark, output_path)
    assert shard_sizes(sharded_df) == pytest.approx(
        [sum(len(text) + 16 for _, text in rows) / 4] * 4, abs=20_016
    )
    assert sorted(sharded_df.select("doc_id", "text").collect()) == rows


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (None, ""), *[(2, "again")] * 30, (3, prose(100_000))]]
)
def test_preserves_edge_case_rows_and_clashing_columns(spark, tmp_path, rows):
    docs = with_clashing_columns(
        documents(spark, rows), "value", "path", "target", "_metadata", "Shard", "slot"
    )
    docs.write.parquet(str(tmp_path / "old"))
    reshard(spark, str(tmp_path / "old"), str(tmp_path / "new"), 5)
    sharded_df = read_shards(spark, str(tmp_path / "new"))
    assert_same_rows(sharded_df.drop("shard", "slot"), docs.drop("Shard", "slot"))
    assert sum(shard_sizes(sharded_df)) == sum(len(text or "") + 16 for _, text in rows)


def test_rejects_partitioned_table_instead_of_dropping_partition_columns(
    spark, tmp_path
):
    documents(spark, [(1, "one")]).write.partitionBy("doc_id").parquet(
        str(tmp_path / "old")
    )
    with pytest.raises(ValueError, match="partition columns"):
        reshard(spark, str(tmp_path / "old"), str(tmp_path / "new"), 2)
    assert read_shards(spark, str(tmp_path / "old" / "doc_id=1")).collect() == [
        ("one", 0, 0)
    ]


def test_query_produces_forty_balanced_shards(spark):
    folder = data_folder("sf0.01")
    rows = queries.balanced_shards(spark, folder).toPandas()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(folder, "documents")
    }
    expected = sorted(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert sorted(zip(rows["doc_id"], rows["size"], rows["text_crc32"])) == expected
    sizes = rows.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(40)) and sizes.max() < 1.02 * sizes.min()
