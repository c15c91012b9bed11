"""Tests comparing winnowing with a brute-force sliding-window search on synthetic texts."""

import random
import re

import pytest

from launchlens.llm import queries, queries_sql
from launchlens.llm.winnowing import (
    drop_contaminated,
    find_contamination,
    with_winnowed_positions,
)
from tests.llm.support import documents, prose, run_sql, with_clashing_columns, words
from tests.support import assert_same_rows, data_folder


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_search(
    text: str | None, items: list[tuple], window: int
) -> tuple[int, list[int], list[int]]:
    tokens = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = reference_tokenize(item)
        size = min(len(item), window)
        windows = {
            tuple(item[start : start + size])
            for start in range(len(item) - size + 1)
            if size
        }
        for start in range(len(tokens) - size + 1):
            if tuple(tokens[start : start + size]) in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(tokens), sorted(hit_positions), sorted(matched_ids - {None})


def outcome(row) -> tuple[int, list[int], list[int]]:
    hit_positions = [
        position for start, end in row.spans for position in range(start, end)
    ]
    assert row.n_hit == len(hit_positions) and row.contaminated == bool(hit_positions)
    return row.n_words, hit_positions, row.item_ids


@pytest.mark.parametrize(
    "options",
    [
        {"window": 10},
        {"window": 10, "max_broadcast_bytes": -1},
        {"window": 6, "gram": 2},
    ],
)
def test_finds_every_occurrence_despite_hash_ties(spark, options):
    rng = random.Random(0)
    items = [(size, " ".join(rng.choices("ab", k=size))) for size in range(3, 30)] + [
        (1, "c"),
        (2, "C, A"),
    ]
    texts = [
        " ".join(rng.choices("abc", (9, 9, 1), k=rng.randrange(60))) for _ in range(200)
    ]
    actual = find_contamination(
        documents(spark, enumerate(texts)),
        documents(spark, items, "item_id"),
        **options,
    )
    expected = [reference_search(text, items, options["window"]) for text in texts]
    assert list(map(outcome, actual.orderBy("doc_id").collect())) == expected


def test_handles_edge_case_rows_in_documents_and_benchmark(spark, either_route):
    question = words(12, "question")
    items = [
        (1, " ".join(question)),
        (1, " ".join(question)),
        (None, "Éa_b"),
        (2, None),
        (3, "?!"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(question[:9])),
        (4, "éa b"),
        (4, "ÉA-B"),
        (None, "Éa b"),
        (None, "clean"),
    ]
    rows += [(5, prose(150_000) + "\n".join(question[2:]).upper())] * 2
    docs = with_clashing_columns(
        documents(spark, rows), "words", "span", "n_hit", "item_id"
    )
    benchmark = with_clashing_columns(
        documents(spark, items, "item_id"), "doc_id", "length"
    )
    actual = [
        (row.doc_id, *outcome(row))
        for row in find_contamination(docs, benchmark).collect()
    ]
    assert sorted(actual, key=str) == sorted(
        ((n, *reference_search(text, items, 10)) for n, text in rows), key=str
    )
    clean_docs = docs.filter("NOT coalesce(doc_id = 5 OR text LIKE 'É%', false)")
    assert_same_rows(drop_contaminated(docs, benchmark), clean_docs)


def test_empty_tables(spark):
    docs = documents(spark, [(1, "a b")])
    benchmark = documents(spark, [(1, "a b")], "item_id")
    assert find_contamination(docs.limit(0), benchmark).collect() == []
    assert list(
        map(outcome, find_contamination(docs, benchmark.limit(0)).collect())
    ) == [(2, [], [])]


def test_fingerprint_density_is_about_two_sevenths(spark):
    texts = spark.createDataFrame([(words(20_000),)], "words array<string>")
    assert len(
        set(with_winnowed_positions(texts, 10, 5, "picks").first().picks)
    ) == pytest.approx(20_000 * 2 / 7, rel=0.03)


def test_query_matches_reference_sql(spark):
    folder = data_folder("sf0.01")
    expected = run_sql(queries_sql.BENCHMARK_CONTAMINATION, folder)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, folder), expected)
