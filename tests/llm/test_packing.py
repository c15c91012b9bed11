"""Test packing plans against exhaustive search, and packed token IDs against the reference tokenizer."""

import itertools
import os
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from launchlens.llm import queries
from launchlens.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    best_fit_subset,
    pack_documents,
    plan_sequences,
)
from launchlens.llm.token_ids import TextEncoder, pack_ids, token_sizes
from tests.llm.support import documents, prose, read_table_rows, with_clashing_columns
from tests.support import assert_same_rows, data_folder

COUNTS = st.dictionaries(st.integers(1, 20), st.integers(1, 6), max_size=4)
TEXT_FRAGMENTS = [
    *" \n\t\r\xa0\x85\x1c\u3000\u180e",
    "  ",
    "a",
    "The",
    "'s",
    "'",
    "é",
    "😀",
    "12",
    ".",
    "<|endoftext|>",
]


def read_tokenizer_file(filename: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def true_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer_file(), token_sizes(read_tokenizer_file()))


@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text()))
@settings(deadline=None, database=None, max_examples=500)
def test_per_word_encoding_matches_tokenizer(encoder, true_ids, texts):
    assert list(encoder.encode(pa.array(["cut off", *texts])[1:])) == [
        pack_ids(true_ids(text)) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(true_ids):
    small_cache_encoder = TextEncoder(
        read_tokenizer_file(),
        token_sizes(read_tokenizer_file()),
        remembered_bytes=2_000,
    )
    for text in (prose(40, i % 7) for i in range(30)):
        assert (
            list(small_cache_encoder.encode(pa.array([text, text])))
            == [pack_ids(true_ids(text))] * 2
        )


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer_file("word_bpe_49k.json")
    assert (
        token_sizes(tokenizer_json) is None
        and token_sizes(read_tokenizer_file()) is not None
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert list(TextEncoder(tokenizer_json, None).encode(pa.array(["Two  Words"]))) == [
        pack_ids(expected)
    ]


@given(COUNTS, st.integers(0, 40))
@settings(deadline=None, database=None)
def test_best_fit_subset_matches_exhaustive_search(available, capacity):
    choices = itertools.product(*(range(count + 1) for count in available.values()))
    totals = (
        sum(length * count for length, count in zip(available, counts))
        for counts in choices
    )
    subset = best_fit_subset(available, capacity)
    assert subset <= Counter(available) and sum(subset.elements()) == max(
        total for total in totals if total <= capacity
    )


@given(COUNTS)
@settings(deadline=None, database=None)
def test_plan_assigns_each_piece_exactly_once(counts):
    patterns = plan_sequences(counts, 20)
    assert all(sum(pieces.elements()) <= 20 for pieces, _ in patterns)
    assert (
        Counter(
            length
            for pieces, repeats in patterns
            for length in list(pieces.elements()) * repeats
        )
        == counts
    )


def test_plan_outperforms_first_fit_and_does_not_grow_with_corpus_size():
    patterns = plan_sequences({4: 2 * 10**12, 3: 4 * 10**12}, 10)
    assert patterns == [({4: 1, 3: 2}, 2 * 10**12)]


def assert_contiguous(pieces, capacity: int) -> None:
    pieces = pieces.sort_values(["sequence_id", "offset"])
    end_offsets = pieces.groupby("sequence_id")["length"].cumsum()
    assert (
        pieces["offset"] + pieces["length"] == end_offsets
    ).all() and end_offsets.max() <= capacity
    assert pieces["sequence_id"].unique().tolist() == list(
        range(pieces["sequence_id"].nunique())
    )


def test_packs_edge_cases_losslessly_regardless_of_partitioning(
    spark, true_ids, either_route
):
    rows = [
        (1, None),
        (None, ""),
        (2, " a" * 15),
        (3, " a" * 16),
        *[(4, "twice over")] * 2,
        (5, prose(20_000)),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "length", "ids", "offset", "rank"
    )
    packed = pack_documents(docs, capacity=16)
    pieces = packed.toPandas()
    expected = Counter(
        (doc_id or 0, start, len(ids), pack_ids(ids[start : start + 16]))
        for doc_id, ids in ((doc_id, [*true_ids(text), 0]) for doc_id, text in rows)
        for start in range(0, len(ids), 16)
    )
    assert (
        Counter(
            zip(
                pieces["doc_id"].fillna(0),
                pieces["start"],
                pieces["doc_tokens"],
                pieces["ids"],
            )
        )
        == expected
    )
    assert_contiguous(pieces, 16)
    assert_same_rows(
        pack_documents(documents(spark, rows[::-1]).repartition(3), capacity=16), packed
    )

    ids_by_sequence = (
        pieces.sort_values("offset").groupby("sequence_id")["ids"].agg(b"".join)
    )
    for row in assemble_sequences(packed, 16, pad_id=7).collect():
        assert row.ids == ids_by_sequence[row.sequence_id] + pack_ids(
            [7] * (16 - row.tokens)
        )


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(pack_documents(documents(spark, []))).collect() == []


def test_query_packs_all_tokens_with_little_padding(spark, true_ids):
    folder = data_folder("sf0.01")
    pieces = queries.packed_pieces(spark, folder).toPandas()
    ids_by_doc = {
        row["doc_id"]: [*true_ids(row["text"]), 0]
        for row in read_table_rows(folder, "documents")
    }
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            pack_ids(ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length])
        )
    assert_contiguous(pieces, 1024)
    assert pieces["length"].sum() > 0.99 * 1024 * pieces["sequence_id"].nunique()
