"""Test near-duplicate clustering against a brute-force pairwise comparison of synthetic texts."""

import itertools
import random
from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from launchlens.llm import near_duplicates, queries
from launchlens.llm.components import connected_components
from launchlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_clusters
from launchlens.llm.order_sketches import SketchSettings, sketch, word_hashes
from launchlens.runtime import session_settings
from tests.llm.support import (
    documents,
    prose,
    read_table_rows,
    with_clashing_columns,
    words,
)
from tests.support import LARGE_DATA_CONFIG, assert_same_rows, data_folder


def shingles(text: str) -> list[tuple]:
    tokens = text.split()
    return [
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    ]


def reference_similarity(left: list, right: list) -> float:
    positions, tails = defaultdict(list), []
    for position, shingle in enumerate(right):
        positions[shingle].append(position)
    for shingle in left:
        for position in reversed(positions[shingle]):
            tails[bisect_left(tails, position) : bisect_left(tails, position) + 1] = [
                position
            ]
    return len(tails) / (len(left) + len(right) - len(tails))


def reference_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def apply_random_edits(
    text: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    text = list(text)
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text[position : position + rng.randrange(2)] = words(
            rng.randrange(2), rng.random()
        )
    return text


def signature_agreement(left: str, right: str) -> float:
    left_sig, right_sig = (
        sketch(hashes, SketchSettings(sketches=2000))
        for hashes in word_hashes(pa.array([left, right]))
    )
    return np.mean(left_sig == right_sig)


def test_sketch_agreement_matches_theory_and_reflects_order_and_repetition():
    text = [f"w{n}" for n in range(1004)]
    assert signature_agreement(" ".join(text), " ".join(text[:804])) == pytest.approx(
        0.8**4, abs=0.04
    )
    # Four k-mers keep their order only if all lie in the same half.
    assert signature_agreement(
        " ".join(text), " ".join(text[502:] + text[:502])
    ) == pytest.approx(2 / 2**4, abs=0.03)
    assert signature_agreement(" ".join(text[:50] * 2), " ".join(text[:50] * 20)) < 0.01


def test_connected_components_on_path_star_and_random_graphs(spark, either_route):
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(rng.sample(range(-100, 100), 200)),
        *((499, n) for n in range(200, 400)),
    ]
    edges += [tuple(rng.choices(range(500, 700), k=2)) for _ in range(120)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


@pytest.mark.parametrize(
    ("slice_texts", "settings"), [(1000, {}), (3, LARGE_DATA_CONFIG)]
)
def test_clusters_match_brute_force_comparison(spark, slice_texts, settings):
    rng, texts = random.Random(0), []
    for group_id, size in enumerate((2, 3, 8, 30, 120)):
        variants = [words(120, group_id) if group_id else words(30) * 4]
        for _ in range(size):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randrange(7), rng)
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    pairs = itertools.combinations(enumerate(map(shingles, texts)), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if reference_similarity(left, right) >= 0.8
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    assert 20 < len(set(expected.values())) < 100
    with session_settings(spark, settings):
        actual = near_duplicate_clusters(
            documents(spark, enumerate(texts)), slice_texts=slice_texts
        )
        assert dict(actual.collect()) == expected


def test_clusters_short_texts_at_similarity_threshold(spark):
    texts = []
    for pair_id, (short_len, long_len) in enumerate(
        [(8, 9)] * 4000 + [(9, 10), (12, 14), (13, 13)] * 300
    ):
        text = [f"p{pair_id}w{n}" for n in range(long_len + 1)]
        texts += [
            " ".join(text[:short_len]),
            " ".join(text[1:] if short_len == long_len else text[:long_len]),
        ]
    clusters = near_duplicate_clusters(documents(spark, enumerate(texts))).collect()
    assert len(clusters) == len(texts)
    assert [
        doc_id for doc_id, cluster_id in clusters if cluster_id != doc_id // 2 * 2
    ] == []


def test_skips_comparing_texts_that_share_only_boilerplate(spark, monkeypatch):
    texts = [" ".join([*words(100, "boilerplate"), *words(40, n)]) for n in range(300)]
    texts.append(texts[7] + " and more")
    captured_dfs = []
    original_fn = near_duplicates._unsettled_buckets
    monkeypatch.setattr(
        near_duplicates,
        "_unsettled_buckets",
        lambda df: captured_dfs.append(df) or original_fn(df),
    )
    clusters = dict(
        near_duplicate_clusters(
            documents(spark, enumerate(texts)), slice_texts=10
        ).collect()
    )
    assert clusters == {n: n for n in range(300)} | {300: 7}
    assert (
        max(row["count"] for row in captured_dfs[0].groupBy("bucket").count().collect())
        <= 10
    )


def test_deduplication_handles_edge_cases_threshold_and_long_texts(spark):
    long_text = prose(100_000)
    tokens = [f"w{n}" for n in range(104)]
    clusters = {
        1: [(1, None), (2, ""), (3, " \n")],
        4: [
            (4, "Two words."),
            (None, "two, WORDS"),
            (5, "Two words."),
            (5, "Two words."),
        ],
        6: [(6, "two others")],
        7: [(7, " ".join(tokens)), (8, " ".join(tokens[:84]))],
        9: [(9, " ".join(tokens[21:]))],
        10: [(10, long_text), (11, f"Preface. {long_text}")],
        12: [(12, long_text[:300_000] + prose(50_000, 1))],
        13: [(13, " ".join(tokens[52:] + tokens[:52]))],
        None: [(None, "without an id")],
    }

    def make_docs(rows):
        return with_clashing_columns(
            documents(spark, rows), "node", "class_id", "content", "copy"
        )

    docs = make_docs(row for rows in clusters.values() for row in rows)
    expected = [
        (doc_id, cluster_id)
        for cluster_id, rows in clusters.items()
        for doc_id, _ in rows
    ]
    assert sorted(
        map(tuple, near_duplicate_clusters(docs).collect()), key=str
    ) == sorted(expected, key=str)
    assert_same_rows(
        drop_near_duplicates(docs.union(docs)),
        make_docs(rows[0] for rows in clusters.values()),
    )


def test_empty_input_returns_no_rows(spark):
    empty = documents(spark, [])
    assert (
        near_duplicate_clusters(empty).collect()
        == drop_near_duplicates(empty).collect()
        == []
    )


def test_query_clusters_similar_documents_and_separates_dissimilar_ones(spark):
    folder = data_folder("sf0.01")
    clusters = dict(queries.duplicate_clusters(spark, folder).collect())
    shingle_sets = {
        row["doc_id"]: set(shingles(row["text"]))
        for row in read_table_rows(folder, "documents")
    }
    assert clusters.keys() == shingle_sets.keys()
    max_similarity = defaultdict(float)
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if (
            clusters[left_id] == clusters[right_id]
            or 0.8 * len(left) <= len(right) <= len(left) / 0.8
        ):
            overlap = len(left & right)
            jaccard = overlap / (len(left) + len(right) - overlap)
            assert jaccard < 0.85 or clusters[left_id] == clusters[right_id]
            for doc_id in (left_id, right_id) * (
                clusters[left_id] == clusters[right_id]
            ):
                max_similarity[doc_id] = max(max_similarity[doc_id], jaccard)
    assert len(max_similarity) > 50 and min(max_similarity.values()) > 0.7
