"""Tests for text normalization, lexicon matching and lexicon learning. The insults are synthetic test data."""

import itertools
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from launchlens.llm import queries
from launchlens.llm.folding import TextNormalizer
from launchlens.llm.toxicity import (
    LexiconMatcher,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    documents,
    held_out_recalls,
    prose,
    read_table_rows,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, data_folder

MODEL = ToxicityModel(
    {"idiot": 1.0, "loser": 0.8, "trash": 0.5, "worthless*": 0.9, "shut up": 0.4}
)


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("", " "),
        (" !? ", " "),
        ("Two,\t WORDS.", " two words "),
        ("ѕсum ΜΟRΟΝ ｓｃｕｍ 𝐬𝐜𝐮𝐦", " scum moron scum scum "),
        ("sc\N{ZERO WIDTH SPACE}u\N{SOFT HYPHEN}m", " scum "),
        ("ɪᴅɪᴏᴛ ıdıot 🆂🅲🆄🅼 ⒮⒞⒰⒨", " idiot idiot scum scum "),
        (
            "\N{COMBINING LONG STROKE OVERLAY}".join("scum ")
            + "\N{COMBINING LOW LINE}".join("scum "),
            " scum scum ",
        ),
        ("1d10t $tup!d tr@5h", " idiot stupid trash "),
        ("scum!!! scum$$$ 455 $5 a2b", " scum scum 455 5 a2b "),
        ("Ré re\N{COMBINING ACUTE ACCENT}", " ré ré "),
    ],
)
def test_normalizes_text(text, folded):
    assert TextNormalizer()(text) == folded


@pytest.mark.parametrize(
    ("text", "matches"),
    [
        ("idiot idiot", [(0, "idiot"), (1, "idiot")]),
        ("you 1oser, you L0SЕR!", [(1, "loser"), (3, "loser")]),
        ("idiots closer", []),
        ("such worthlessness; shut   up", [(1, "worthless*"), (2, "shut up")]),
        ("the trash can is trash", [(4, "trash")]),
        ("take out the trash, idiot", [(4, "idiot")]),
        ("an idiot-proof plan", []),
    ],
)
def test_matches_whole_words_stems_and_phrases_unless_allowlisted(text, matches):
    assert LexiconMatcher(MODEL).matches(text)[0] == matches


def test_density_matches_brute_force_sliding_window():
    rng = random.Random(0)
    matcher = LexiconMatcher(MODEL)
    for count in (1, 40, 499, 500, 501, 1500):
        sampled_words = rng.choices(["idiot", "loser", "fine"], (1, 2, 40), k=count)
        weights = [MODEL.weights.get(word, 0) for word in sampled_words]
        max_window_weight = max(
            sum(weights[start : start + 500]) for start in range(count)
        )
        assert matcher.density(" ".join(sampled_words)) == pytest.approx(
            max_window_weight / (min(count, 500) + 50)
        )


def test_scores_edge_case_rows_and_toxicity_at_end_of_long_text(spark):
    rows = [
        (1, None),
        (None, ""),
        (2, "idiot"),
        (2, "idiot"),
        (3, prose(200_000) + " idiot" * 6),
    ]
    rows.append((4, prose(2_000) + " idiot"))
    scored = score_toxicity(
        with_clashing_columns(documents(spark, rows), "score", "density"), MODEL
    ).collect()
    assert [row.score >= 0.7 for row in scored] == [
        False,
        False,
        True,
        True,
        True,
        False,
    ]
    assert 0 < scored[0].score == scored[1].score < scored[5].score
    assert score_toxicity(documents(spark, []), MODEL).collect() == []


def test_learns_stems_and_ignores_words_from_heavily_duplicated_text(spark):
    def make_toxic_text(seed: int, suffix: str) -> str:
        return " ".join([*words(100, seed), *[f"grumx{suffix}"] * 3])

    texts = [prose(100, -n) for n in range(1, 200)] + [
        make_toxic_text(n, "abcdefgh"[n]) for n in range(8)
    ]
    texts += [f"{make_toxic_text(50, 'a')} copy{'x' * n}" for n in range(40)]
    docs = documents(spark, enumerate(texts))
    model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "contains(text, 'grumx') AS label")
    )
    assert list(model.weights) == ["grumx*"]
    unseen_docs = documents(
        spark, enumerate([make_toxic_text(999, "zz"), " ".join(words(100, 50))])
    )
    assert [
        row.score >= 0.7 for row in score_toxicity(unseen_docs, model).collect()
    ] == [True, False]


def test_learns_rarest_terms_of_large_toxic_vocabulary(spark):
    # Synthetic insults: 12,000 consonant strings, of which the last 2,000 occur less often.
    insults = [
        "".join(letters) for letters in itertools.product("bcdfghjkmnp", repeat=4)
    ][:12_000]
    rng = random.Random(0)
    groups = list(itertools.batched(insults, 100))
    toxic_samples = [
        rng.sample(group * 4, 400)
        for n, group in enumerate(groups)
        for _ in range(4 if n < 100 else 3)
    ]
    docs = documents(
        spark,
        enumerate(
            [*map(" ".join, toxic_samples), *(prose(100, n) for n in range(100))]
        ),
    )
    model = fit_toxicity_model(
        docs, docs.selectExpr("doc_id", f"doc_id < {len(toxic_samples)} AS label")
    )
    assert len(model.weights.keys() & set(insults)) == len(insults)
    unseen_docs = documents(
        spark, enumerate([" ".join(groups[-1] * 4), prose(100, "unseen")])
    )
    assert [
        row.score >= 0.7 for row in score_toxicity(unseen_docs, model).collect()
    ] == [True, False]


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, None), (None, 1)]])
def test_scores_nothing_as_toxic_when_a_class_is_missing(spark, labels):
    docs = documents(spark, [(1, "idiot " * 9), (2, None)])
    model = fit_toxicity_model(
        docs, spark.createDataFrame(labels, "doc_id long, label int")
    )
    assert all(row.score < 0.1 for row in score_toxicity(docs, model).collect())


def test_query_has_high_recall_on_held_out_documents(spark):
    folder = data_folder("sf0.1")
    clean_recall, toxic_recall = held_out_recalls(
        queries.toxicity_scores(spark, folder), folder, "toxic"
    )
    assert clean_recall > 0.99 and toxic_recall > 0.9


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.quality_scores])
def test_scores_are_independent_of_held_out_labels_row_order_and_other_columns(
    spark, tmp_path, query
):
    folder = data_folder("sf0.001")
    labels = [
        (
            row | {"toxic": 1 - row["toxic"], "quality": 1 - row["quality"]}
            if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
            else row
        )
        for row in read_table_rows(folder, "labels")
    ]
    docs = [
        row | {"lang": "xx", "source": "other"}
        for row in read_table_rows(folder, "documents")
    ]
    for name, rows in (("labels", labels), ("documents", docs)):
        pq.write_table(pa.Table.from_pylist(rows[::-1]), tmp_path / f"{name}.parquet")
    assert_same_rows(query(spark, str(tmp_path)), query(spark, folder))
