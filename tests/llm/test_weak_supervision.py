"""Test text counts against a Python reference and the label model against rules of known accuracy. The spam is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from launchlens.llm import queries
from launchlens.llm.weak_supervision import (
    drop_low_quality,
    fit_label_model,
    score_quality,
    text_counts,
)
from tests.llm.support import documents, prose, read_table_rows, with_clashing_columns
from tests.support import assert_same_rows, data_folder

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_base(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_base_counts_match_python_reference_on_edge_case_texts(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "A",
        "😀",
        "#|",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\x00",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "a a a a",
        "ab c d a bc d",
        prose(49),
        prose(50),
        prose(150_000) + " " + prose(999),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)]
    actual = (
        score_quality(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select(*BASE_COLUMNS)
        .collect()
    )
    assert list(map(tuple, actual)) == list(map(plain_base, texts))


def test_base_check_allows_exactly_half_repeated_words(spark):
    texts = [
        " ".join(f"w{n}" for n in [*range(15), *range(100, 100 + n_unique), *range(15)])
        for n_unique in (30, 29)
    ]
    actual = (
        score_quality(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [(row.n_repeat_words, row.base_failed) for row in actual] == [
        (30, False),
        (30, True),
    ]


def test_label_model_recovers_accuracies_without_labels_and_beats_all_must_pass_baseline(
    spark,
):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.9, 0.6, 0.8])
    accuracy_on_bad = np.array([0.9, 0.8, 0.7, 0.55, 0.9])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    df = spark.createDataFrame(
        pd.DataFrame(votes, columns=list("abcde")).assign(good=is_good[:, 0])
    )
    votes_df = df.select("good", F.struct(*"abcde").alias("votes"))

    model = fit_label_model(votes_df)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.03
    )
    n_correct = votes_df.where(
        (model.posterior(F.col("votes")) >= 0.5) == F.col("good")
    ).count()
    assert (
        n_correct / 20_000
        > 0.9
        > 0.75
        > ((votes >= 0).all(axis=1) == is_good[:, 0]).mean()
    )


def test_drops_low_quality_but_keeps_edge_case_rows_and_single_rule_failures(
    spark, either_route
):
    clean_rows = [
        *((n, prose(200, n)) for n in range(60)),
        (None, prose(90)),
        (7, prose(200, 7)),
    ]
    clean_rows.append((60, prose(200, 60) + "\nOn we go." * 9))
    spam_rows = [
        (100 + n, separator.join(prose(200, -n).split()))
        for n, separator in enumerate(["*** ", "$$$ ", "!! "] * 4)
    ]
    low_quality_rows = [*spam_rows, (7, "too short"), (200, None), (None, "")]
    docs, expected = (
        with_clashing_columns(documents(spark, rows), "words", "votes", "kept")
        for rows in (clean_rows + low_quality_rows, clean_rows)
    )
    assert_same_rows(drop_low_quality(docs), expected)
    assert score_quality(docs).where("doc_id = 60").first().votes.duplicate_lines == -1


def test_empty_input_yields_empty_output(spark):
    assert (
        score_quality(documents(spark, [])).collect()
        == drop_low_quality(documents(spark, [])).collect()
        == []
    )


def test_text_counts_uses_no_python_udf_or_shuffle(spark, capsys):
    text_counts(
        queries.load_table(spark, data_folder("sf0.001"), "documents").select("text")
    ).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and "ReadSchema: struct<text:string>" in plan
    )


def test_drop_low_quality_filters_without_join(spark, either_route, capsys):
    docs = queries.load_table(spark, data_folder("sf0.001"), "documents")
    filtered_df = drop_low_quality(docs)
    filtered_df.explain()
    assert not re.search("Python|Arrow|Exchange|Join", capsys.readouterr().out)
    assert_same_rows(
        filtered_df, docs.join(score_quality(docs).where("kept"), "doc_id", "semi")
    )


def test_query_matches_labels_for_documents_passing_base_check(spark):
    folder = data_folder("sf0.01")
    actual = {
        row.doc_id: row for row in queries.quality_rule_votes(spark, folder).collect()
    }
    for row in read_table_rows(folder, "documents"):
        assert tuple(
            actual[row["doc_id"]][name] for name in BASE_COLUMNS
        ) == plain_base(row["text"])
    assert not any(row.kept for row in actual.values() if row.base_failed)
    labeled_rows = [
        (actual[row["doc_id"]], row["quality"])
        for row in read_table_rows(folder, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept == quality
                for row, quality in labeled_rows
                if not row.base_failed
            ]
        )
        > 0.98
    )
