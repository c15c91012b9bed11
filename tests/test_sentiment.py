"""Test the sentiment rules on synthetic sentences against hand-calculated valence sums."""

import math

import pyarrow as pa
import pytest

from launchlens.functions import tone
from launchlens.functions.text import WHITE_SPACE
from launchlens.operators.sentiment import SentimentScorer
from launchlens.plans import sentiment
from launchlens.sources.tables import load_lexicon, load_reviews
from tests.support import (
    LEXICON,
    assert_same_rows,
    review,
    make_lexicon_entry,
    write_tables,
)

_MORE_VALENCES = {
    ":)": 2.0,
    ":-(": -1.5,
    "no": -1.2,
    "kind": 2.4,
    "bomb": -2.2,
    "die": -2.9,
    "doubt": -1.5,
}
WORDS = pa.array(
    [
        *LEXICON,
        *(
            make_lexicon_entry(token, valence=value)
            for token, value in _MORE_VALENCES.items()
        ),
    ]
)

_EXTRAS = {
    "emoticon": {
        "<3": 1.9,
        "</3": -2.6,
        ":(": -1.9,
        ":((": -3.0,
        ">:(": -2.8,
        ":D": 2.3,
    },
    "emoji": {"😍": 2.5, "👍": 1.0, "👍🏽": 0.7},
    "idiom": {
        "the bomb": 3.0,
        "to die for": 3.0,
        "too good": 1.2,
        "too good to last": -1.2,
        "nothing but foam": -2.3,
    },
}
EXTRAS = [
    {"entry": entry, "kind": kind, "valence": valence, "boost": 0.0}
    for kind, valences in _EXTRAS.items()
    for entry, valence in valences.items()
] + [{"entry": "kind of", "kind": "idiom", "valence": 0.0, "boost": -0.293}]

SHARED_SUMS = {
    None: 0,
    "": 0,
    "plain words!!!": 0,
    "good": 1.9,
    '"Good,"　(great)': 1.9 + 3.1,
    "Pésimo": -2.3,
    "goodness good-ish": 0,
    "very good": 1.9 + 0.293,
    "slightly bad": -2.5 + 0.293,
    "very a b good": 1.9 + 0.293 * 0.9,
    "very a b c good": 1.9,
    "not good": 1.9 * -0.74,
    "not - - - - good": 1.9 * -0.74,
    "isn't very good": (1.9 + 0.293) * -0.74,
    "not not good": 1.9 * 0.74**2,
    "good but bad but good": 1.9 * 0.5 + (-2.5 + 1.9) * 1.5,
    "bad!!": -2.5 - 2 * 0.292,
    "good!!!!!!!": 1.9 + 4 * 0.292,
    "it is not": 0,
    "great": 3.1,
}
CORE_SUMS = {"it is GOOD??": 1.9, "never so good": (1.9 + 0.293) * -0.74, ":)": 0}
FULL_SUMS = {
    "it is GOOD": 1.9 + 0.733,
    "IT IS GOOD": 1.9,
    "VERY bad": -2.5 - 0.293 - 0.733,
    "good?": 1.9,
    "good???": 1.9 + 0.54,
    "bad?????": -2.5 - 0.96,
    "arrived :) late :-(": 2.0 - 1.5,
    "it came <3 then leaked :( :(": 1.9 - 2 * 1.9,
    "can't love it": 3.2 * -0.74,
    "never so good": (1.9 + 0.293) * 1.25,
    "without doubt great": -1.5 * -0.74 + 3.1,
    "no": -1.2,
    "no good": 1.9 * -0.74,
    "the least good": 1.9 * -0.74,
    "at least good": 1.9,
    "kind": 2.4,
    "kind of bad": -2.5 + 0.293,
    "it is the bomb": 3.0,
    "to die for": 3.0,
    "good😍👍🏽👍": 1.9 + 2.5 + 0.7 + 1.0,
    "not 😍": 2.5 * -0.74,
    "GOOD 😍": 1.9 + 2.5,
    "well :((, </3 >:(😍": -3.0 - 2.6 - 2.8 + 2.5,
    "well :D! :d a:Db": 2.3 + 0.292,
    "(Too \t good).": 1.2,
    "too-good-to-last": -1.2,
    "too good to die for": 1.2 + 3.0,
    "tattoo good": 1.9,
    "good, nothing but foam": 1.9 - 2.3,
    "very THE BOMB": 3.0 + 0.733 + 0.293,
}


def normalise_valence_sums(sums: dict) -> dict:
    return {
        text: round(total / math.sqrt(total * total + 15), 4)
        for text, total in sums.items()
    }


def scores(rules, texts: list, lexicon: pa.Array = WORDS) -> list[float]:
    extras = tone.ExtraLexicon(EXTRAS if rules is tone.full_rules else [])
    return rules(tone.Tokens(pa.array(texts, pa.string()), extras), lexicon).to_pylist()


@pytest.mark.parametrize(
    ("rules", "sums"),
    [
        (tone.core_rules, SHARED_SUMS | CORE_SUMS),
        (tone.full_rules, SHARED_SUMS | FULL_SUMS),
    ],
)
def test_rules_match_expected_scores_individually_and_batched(rules, sums):
    assert dict(zip(sums, scores(rules, list(sums)))) == normalise_valence_sums(sums)
    assert {text: scores(rules, [text])[0] for text in sums} == normalise_valence_sums(
        sums
    )


@pytest.mark.parametrize("rules", [tone.core_rules, tone.full_rules])
def test_rules_handle_empty_batch_and_empty_lexicon(rules):
    assert scores(rules, []) == []
    assert scores(rules, ["good!"], WORDS[:0]) == [0.0]


def test_full_rules_use_only_base_lexicon_without_extras():
    tokens = tone.Tokens(pa.array([":)", "<3 😍 to die for"], pa.large_string()))
    assert tone.full_rules(
        tokens, pa.array([make_lexicon_entry(":)", valence=-1.0)])
    ).to_pylist() == [-0.25, 0.0]


def test_queries_load_emoticons_emoji_and_idioms_from_extras_table(spark, tmp_path):
    posts = [
        review(text, text=text) | {"post_id": post_id}
        for post_id, text in enumerate(FULL_SUMS)
    ]
    lexicon_tables = {
        "sentiment_lexicon": WORDS.to_pylist(),
        "sentiment_extras": EXTRAS,
    }
    data_dir = write_tables(
        tmp_path, reviews=posts, informal_reviews=posts, **lexicon_tables
    )
    informal_df = sentiment.informal_review_sentiment(spark, data_dir)
    for scored_df in (
        sentiment.review_sentiment_full_rules(spark, data_dir),
        informal_df,
    ):
        assert dict(
            scored_df.select("parent_asin", "sentiment").collect()
        ) == normalise_valence_sums(FULL_SUMS)
    idiom_row = informal_df.filter("parent_asin = 'to die for'").first()
    assert (idiom_row.polarity, idiom_row.core_polarity) == ("positive", "negative")


def test_word_count_splits_on_all_unicode_whitespace_and_nothing_else():
    texts = [
        None,
        "",
        *(f"{space}a{space}{space}é" for space in WHITE_SPACE),
        "a\x1cb\N{ZERO WIDTH SPACE}c",
    ]
    assert tone.Tokens(pa.array(["cut off", *texts])[1:]).counts().to_pylist() == [
        0,
        0,
        *[2] * len(WHITE_SPACE),
        1,
    ]


@pytest.mark.parametrize("full_rules", [False, True])
def test_lexicon_too_large_to_broadcast_gives_same_scores(
    spark, odd_folder, either_route, full_rules
):
    reviews_df = load_reviews(spark, odd_folder)
    lexicon_df = load_lexicon(spark, odd_folder)
    broadcast_scores_df = SentimentScorer(lexicon_df, full_rules).score_reviews(
        reviews_df
    )
    join_scores_df = SentimentScorer(
        lexicon_df, full_rules, max_broadcast_words=2
    ).score_reviews(reviews_df)
    assert_same_rows(join_scores_df, broadcast_scores_df)


def test_full_rules_query_scores_tail_and_full_text_of_long_review(spark, tmp_path):
    texts = {"long": "awful " + "x " * 20_000 + "GOOD", "short": "awful", "none": None}
    data_dir = write_tables(
        tmp_path, reviews=[review(name, text=text) for name, text in texts.items()]
    )
    rows = sentiment.review_sentiment_full_rules(spark, data_dir).collect()
    assert {
        row.parent_asin: (row.sentiment, row.polarity, row.whole_text_sentiment)
        for row in rows
    } == {
        "long": (0.5622, "positive", 0.1613),
        "short": (-0.4588, "negative", -0.4588),
        "none": (0.0, "neutral", 0.0),
    }
