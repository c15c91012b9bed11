"""Tests for the byte-level network: gradients, chunk coverage and accuracy on held-out labels."""

import numpy as np
import pytest

from launchlens.llm import queries
from launchlens.llm.byte_network import FILTER_BYTES, ByteNetwork, chunk_texts
from launchlens.llm.quality_classifier import fit_quality_network, score_quality
from tests.llm.support import documents, held_out_recalls, prose, with_clashing_columns
from tests.support import data_folder


def junk(count: int, seed: int = 0) -> str:
    """Generate synthetic spam text."""
    return prose(count, seed).upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_filter_window(size):
    text = np.random.default_rng(size).bytes(size)
    chunks, counts = chunk_texts([b"before", text, b"after"])
    text_chunks = [chunk.tobytes() for chunk in chunks[1:-1]]
    assert counts.tolist() == [1, len(text_chunks), 1] and text_chunks
    assert all(
        any(text[start : start + FILTER_BYTES] in chunk for chunk in text_chunks)
        for start in range(size)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(size=weight.shape) / 4 for weight in ByteNetwork.untrained(rng))
    )
    texts = [rng.bytes(400) for _ in range(3)]
    labels = np.array([0, 1, 1])

    def compute_loss(perturbed_network: ByteNetwork) -> float:
        return -np.log(
            np.abs(1 - labels - perturbed_network.probabilities(texts))
        ).mean()

    for name, gradient in (
        network.gradients(chunk_texts(texts)[0], labels)._asdict().items()
    ):
        step = 1e-7 * rng.normal(size=gradient.shape)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + sign * step})
            for sign in (1, -1)
        )
        assert (
            compute_loss(network_plus) - compute_loss(network_minus)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_scores_full_texts_and_edge_case_rows(spark):
    train_df = documents(
        spark,
        [
            *((n, (junk, prose)[n % 2](80, n)) for n in range(40)),
            (40, None),
            (1, prose(9)),
        ],
    )
    labels = make_labels_df(
        spark, [*((n, n % 2) for n in range(41)), (3, 1), (4, None), (None, 1), (99, 0)]
    )
    network = fit_quality_network(train_df, labels, steps=150)

    rows = [
        (1, prose(200_000)),
        (2, prose(500) + junk(20_000)),
        (3, None),
        (None, ""),
        (3, None),
    ]
    scored_df = score_quality(
        with_clashing_columns(documents(spark, rows), "score", "label"), network
    )
    clean_score, trailing_spam_score, *empty_scores = [
        row.score for row in scored_df.collect()
    ]
    assert (
        clean_score > 0.9
        and trailing_spam_score < 0.1
        and len(set(empty_scores)) == 1
        and 0 <= empty_scores[0] <= 1
    )
    assert score_quality(documents(spark, []), network).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 0)], 1 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, expected):
    docs = documents(spark, [(1, "one"), (2, "two")])
    network = fit_quality_network(docs, make_labels_df(spark, labels))
    assert [
        row.score for row in score_quality(docs, network).collect()
    ] == pytest.approx([expected] * 2)


def test_query_has_high_recall_on_held_out_documents(spark):
    folder = data_folder("sf0.1")
    junk_recall, good_recall = held_out_recalls(
        queries.quality_scores(spark, folder), folder, "quality"
    )
    assert junk_recall > 0.93 and good_recall > 0.99
