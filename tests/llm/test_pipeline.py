"""Tests for the five pipeline stages on a synthetic corpus with one injected case each, including a fake credential."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from launchlens.llm.corpus import bounded_sample
from launchlens.llm.packing import DEFAULT_TOKENIZER
from launchlens.sources.tables import write_table
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support import assert_same_rows

CLEAN_DOCS = {n: prose(150 + 40 * n, n) for n in range(30)} | {
    None: prose(100, "no id")
}
QUESTION = prose(20, "question")
SECRET_DOC_TEMPLATE = prose(100, "leaky") + " Use password: {} to get in."
INJECTED_DOCS = [
    (50, None),
    (51, "$$$ ".join(prose(100, "junk").split())),
    (52, CLEAN_DOCS[3] + " The end."),
    (4, CLEAN_DOCS[4]),
    (53, f"{prose(100, 'host')} {QUESTION}"),
    (54, SECRET_DOC_TEMPLATE.format("hunter22")),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    write_table(
        documents(spark, [(1, QUESTION)], "item_id"), str(tmp_path), "benchmark"
    )
    return str(tmp_path)


def test_each_stage_takes_effect_and_preserves_schema(spark, folder):
    docs = documents(spark, [*CLEAN_DOCS.items(), *INJECTED_DOCS]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs = write_table(
        with_clashing_columns(docs, "kept", "spans", "words"), folder, "documents"
    )
    stage_df, remaining_ids = docs, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = write_table(stage(spark, stage_df, folder), folder, name)
        assert stage_df.dtypes == docs.dtypes
        remaining_ids.append(
            sorted(
                row.doc_id
                for row in stage_df.filter("doc_id = 4 OR doc_id >= 50").collect()
            )
        )
    assert remaining_ids == [[4, 4, 52, 53, 54], [4, 53, 54], [4, 54], [4, 54]]
    expected = CLEAN_DOCS | {54: SECRET_DOC_TEMPLATE.format("[SECRET]")}
    assert {row.doc_id: (row.text, row.n_chars) for row in stage_df.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }

    token_buffers = dict.fromkeys(expected, b"")
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        token_buffers[piece.doc_id] += piece.ids
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    assert {
        doc_id: tokenizer.decode(np.frombuffer(buffer, "<u4")[:-1])
        for doc_id, buffer in token_buffers.items()
    } == expected


def test_all_stages_tolerate_invalid_utf8(spark, folder):
    # The last byte is intentionally invalid UTF-8.
    docs = documents(spark, [(1, CLEAN_DOCS[1])]).withColumn(
        "text", F.expr("concat(text, string(X'FF'))")
    )
    write_table(docs, folder, "documents")
    assert [piece.doc_id for piece in corpus_pipeline.run(spark, folder).collect()] == [
        1
    ]


def test_empty_corpus_yields_empty_output(spark, folder):
    write_table(documents(spark, []), folder, "documents")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning_and_duplicates(
    spark,
):
    sample = bounded_sample(spark.range(5000), 100)
    assert sample.distinct().count() == 100
    assert_same_rows(
        bounded_sample(spark.range(0, 7500, 1, 3).selectExpr("id % 5000 AS id"), 100),
        sample,
    )
