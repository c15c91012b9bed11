"""Score text sentiment using a lexicon supplied as a DataFrame."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.functions import tone
from launchlens.functions.text import or_empty, polarity, sentiment_input_text, tail
from launchlens.operators.joins import Lookup
from launchlens.runtime import repartition_small_input
from launchlens.sources import schemas

# Pickle by value so executors need numpy and pyarrow, but not this package.
cloudpickle.register_pickle_by_value(tone)

MAX_BROADCAST_WORDS = 500_000
# Every task compiles the extra lexicon entries into patterns, so more than this many are rejected.
MAX_EXTRAS = 20_000


def truncate_to_scored_text(reviews: DataFrame) -> DataFrame:
    """Truncate each review body to the suffix used for standard scoring, to shrink any shuffle before scoring."""
    return reviews.withColumn("text", tail("text"))


def _collect_extras(extras: DataFrame | None) -> tone.ExtraLexicon:
    rows = (
        []
        if extras is None
        else extras.select(*schemas.EXTRAS.names)
        .limit(MAX_EXTRAS + 1)
        .toArrow()
        .to_pylist()
    )
    if len(rows) > MAX_EXTRAS:
        raise ValueError(
            f"At most {MAX_EXTRAS} emoticons, emoji and idioms can be matched."
        )
    return tone.ExtraLexicon(rows)


class SentimentScorer:
    """Scores text sentiment from -1 to 1, to four decimal places. Null and empty texts score 0.

    A lexicon of up to ``max_broadcast_words`` is broadcast, and texts are scored map-side in Arrow batches.
    A larger one is joined to the texts' tokens, and each text is scored with its matching entries.
    ``extras``, a table of emoticons, emoji and idioms, is only used when ``full_rules`` is set.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        full_rules: bool = False,
        extras: DataFrame | None = None,
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
    ):
        lexicon = lexicon.select(*schemas.LEXICON.names)
        self._rules = tone.full_rules if full_rules else tone.core_rules
        self._extras = _collect_extras(extras if full_rules else None)
        # Collecting one row past the limit is enough to detect a lexicon that is too large to broadcast.
        arrow_lexicon = lexicon.limit(max_broadcast_words + 1).toArrow()
        self._shared_words = self._word_table = None
        if len(arrow_lexicon) <= max_broadcast_words:
            entries = pa.StructArray.from_arrays(
                [column.combine_chunks() for column in arrow_lexicon],
                arrow_lexicon.column_names,
            )
            self._shared_words = lexicon.sparkSession.sparkContext.broadcast(entries)
        else:
            self._word_table = Lookup(lexicon, "token")

    def score(self, frame: DataFrame, **texts: Column) -> DataFrame:
        """Add a score column for each text expression, named after its keyword argument."""
        rules, extras = self._rules, self._extras
        return self._measured(
            frame,
            texts,
            lambda batch, lexicon: rules(tone.Tokens(batch, extras), lexicon),
            "double",
        )

    def score_and_count(self, frame: DataFrame, text: Column) -> DataFrame:
        """Add ``sentiment`` and the word count ``words``, tokenizing the text only once where possible."""
        rules, extras = self._rules, self._extras

        def score_and_count_batch(batch: pa.Array, lexicon: pa.StructArray) -> pa.Array:
            tokens = tone.Tokens(batch, extras)
            # Extras split and merge tokens, so tokenize again without them to count words.
            counts = (tone.Tokens(batch) if extras else tokens).counts()
            return pa.StructArray.from_arrays(
                [rules(tokens, lexicon), counts], ["sentiment", "words"]
            )

        scored = self._measured(
            frame,
            {"_figures": text},
            score_and_count_batch,
            "struct<sentiment: double, words: bigint>",
        )
        return scored.select(*frame.columns, "_figures.*")

    def _measured(
        self,
        frame: DataFrame,
        texts: Mapping[str, Column],
        score_fn: Callable,
        return_type: str,
    ) -> DataFrame:
        """Add a column per text expression by applying ``score_fn(batch, lexicon)`` as an Arrow UDF."""
        frame = repartition_small_input(frame, passes=len(texts))
        broadcast_lexicon = self._shared_words
        if self._word_table is None:
            broadcast_udf = F.arrow_udf(
                lambda batch: score_fn(batch, broadcast_lexicon.value), return_type
            )
            return frame.withColumns(
                {name: broadcast_udf(text) for name, text in texts.items()}
            )
        lookup_udf = F.arrow_udf(
            lambda batch, entries: score_fn(batch, entries.flatten()), return_type
        )
        for name, text in texts.items():
            frame = (
                self._with_entries(frame, text)
                .withColumn(name, lookup_udf(text, "_entries"))
                .drop("_entries")
            )
        return frame

    def score_reviews(self, reviews: DataFrame) -> DataFrame:
        """Add each review's ``sentiment`` and ``polarity``."""
        return self.score(reviews, sentiment=sentiment_input_text()).withColumn(
            "polarity", polarity("sentiment")
        )

    def _with_entries(self, frame: DataFrame, text: Column) -> DataFrame:
        """Add each text's matching lexicon entries. Texts are deduplicated before the lookup."""
        hashed = frame.withColumn("_digest", F.sha2(or_empty(text), 256))
        distinct_texts = hashed.select(
            "_digest", or_empty(text).alias("_text")
        ).distinct()
        extras = self._extras
        keys = F.arrow_udf(
            lambda batch: tone.lookup_keys(tone.Tokens(batch, extras)), "array<string>"
        )("_text")
        matches = self._word_table.join(
            distinct_texts.select(
                "_digest", F.explode(F.array_distinct(keys)).alias("token")
            )
        )
        # The size of each collected list is bounded by the length of its text.
        entries = F.collect_list(F.struct(*schemas.LEXICON.names)).alias("_entries")
        return (
            Lookup(matches.groupBy("_digest").agg(entries), "_digest")
            .join(hashed, "left")
            .drop("_digest")
        )


def contradictions() -> dict[str, Column]:
    """Return named conditions for reviews whose sentiment polarity contradicts their star rating."""
    rating = F.col("rating")
    is_positive = F.col("polarity") == "positive"
    is_negative = F.col("polarity") == "negative"
    return {
        "one_star_positive": (rating == 1) & is_positive,
        "five_star_negative": (rating == 5) & is_negative,
        "low_star_positive": rating.isin(1, 2) & is_positive,
        "high_star_negative": rating.isin(4, 5) & is_negative,
    }
