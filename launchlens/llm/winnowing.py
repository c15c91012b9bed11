"""Find benchmark passages in training documents by winnowing, using only built-in DataFrame functions.

In each sliding window of ``window`` words, only the word k-gram with the smallest hash is kept as a fingerprint
(Schleimer, Wilkerson and Aiken, 2003). Two texts that share a window select the same k-gram from it, so joining on
fingerprints has no false negatives. Each candidate match is then extended to the full window and verified exactly.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.functions.numeric import aliased_columns
from launchlens.llm.corpus import row_key, sanitized_text, exclude_rows
from launchlens.operators.joins import Lookup
from launchlens.runtime import checkpoint

# ASCII letters and digits, plus all non-ASCII characters.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
WINDOW_WORDS, GRAM_WORDS = 10, 5
# Benchmark tables don't grow with the corpus, so they are worth broadcasting well above the session's threshold.
MAX_BROADCAST_BYTES = 128 * 1024**2


def _words() -> Column:
    lowercased = F.translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0).alias("words")


def _starts(length: int) -> str:
    return f"if(size(words) < {length}, array(), sequence(0, size(words) - {length}))"


def with_winnowed_positions(
    texts: DataFrame, span: int, gram: int, output_col: str
) -> DataFrame:
    """Add the position of the minimum-hash k-gram in each ``span``-word window of ``words``, leftmost on ties."""
    if span <= gram:
        return texts.withColumn(output_col, F.expr(_starts(span)))
    # Pack the hash into the high bits and the position into the low bits, so the minimum carries its position.
    gram_words = ", ".join(f"words[i + {offset}]" for offset in range(gram))
    hashes = (
        f"transform({_starts(gram)}, i -> shiftleft(xxhash64({gram_words}), 32) | i)"
    )
    window_hashes = ", ".join(
        f"hashed[i + {offset}]" for offset in range(span - gram + 1)
    )
    positions = (
        f"transform({_starts(span)}, i -> int(least({window_hashes}) & 4294967295))"
    )
    return (
        texts.withColumn("hashed", F.expr(hashes))
        .withColumn(output_col, F.expr(positions))
        .drop("hashed")
    )


def _fingerprint(gram: int) -> Column:
    return F.expr(f"xxhash64(span, slice(words, pick + 1, least(span, {gram})))").alias(
        "fingerprint"
    )


def _prepare_benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the items that contain words, with their window ``length`` and the ``span`` winnowed in each window.

    Each distinct span needs another set of corpus fingerprints, so short items round theirs down to a power of two.
    """
    items = benchmark.select("item_id", _words()).withColumn(
        "length", F.least(F.size("words"), F.lit(window))
    )
    span = f"if(length = {window}, length, shiftleft(1, length(bin(length)) - 1))"
    return checkpoint(items.filter("length > 0").withColumn("span", F.expr(span)))


def _item_windows(items: DataFrame, span: int, gram: int) -> DataFrame:
    """Return each window's ``phrase``, fingerprint and ``reach`` (fingerprint offset and window length, in words)."""
    winnowed = with_winnowed_positions(
        items.filter(F.col("span") == span), span, gram, "picks"
    )
    windows = winnowed.select("*", F.posexplode_outer("picks").alias("start", "pick"))
    window_cols = aliased_columns(
        phrase="concat_ws(' ', slice(words, start + 1, length))",
        reach="struct(pick - start AS lead, length)",
    )
    return windows.filter("start + length <= size(words)").select(
        "item_id", _fingerprint(gram), *window_cols
    )


def _document_fingerprints(
    docs: DataFrame, spans: list[int], window: int, gram: int
) -> DataFrame:
    """Return each document's fingerprints, with the surrounding ``context`` words that a matching window can cover."""
    texts = docs.select(row_key(), _words())
    for span in spans:
        texts = with_winnowed_positions(texts, span, gram, f"picks_{span}")
    span_structs = ", ".join(
        f"struct({span} AS span, array_distinct(picks_{span}) AS picks)"
        for span in spans
    )
    # Use outer explodes: for an inner explode Spark adds a filter on the array's size, which recomputes the array.
    positions = texts.selectExpr(
        "row_key", "words", f"inline_outer(array({span_structs}))"
    )
    positions = positions.select(
        "row_key", "words", "span", F.explode_outer("picks").alias("pick")
    )
    start_expr = f"greatest(pick - {window - gram}, 0)"
    context_cols = aliased_columns(
        context_start=start_expr,
        context=f"slice(words, {start_expr} + 1, {2 * window - gram})",
    )
    return positions.select("row_key", _fingerprint(gram), "pick", *context_cols)


def _merge_consecutive_positions(positions: str) -> Column:
    """Merge consecutive positions in a sorted array into half-open [start, end) ranges."""
    run_starts = (
        f"filter({positions}, (place, i) -> NOT get({positions}, i - 1) <=> place - 1)"
    )
    run_ends = (
        f"filter({positions}, (place, i) -> NOT get({positions}, i + 1) <=> place + 1)"
    )
    return F.expr(
        f"zip_with({run_starts}, {run_ends}, (low, high) -> named_struct('start', low, 'end', high + 1))"
    )


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``row_key``, ``n_hit``, ``spans`` and ``item_ids`` for documents that contain a benchmark window.

    Benchmark tables measured above ``max_broadcast_bytes`` fall back to a shuffle join, with the same result.
    """
    if not 1 <= gram <= window:
        raise ValueError("A k-gram needs at least one word and must fit the window.")
    items = _prepare_benchmark_items(benchmark, window)
    spans = sorted(row.span for row in items.select("span").distinct().collect()) or [
        window
    ]
    windows = checkpoint(
        reduce(DataFrame.union, (_item_windows(items, span, gram) for span in spans))
    )

    def build_lookup(key: str, value: str) -> Lookup:
        return Lookup(
            windows.groupBy(key).agg(F.collect_set(value).alias(value)),
            key,
            max_broadcast_bytes,
        )

    candidates = build_lookup("fingerprint", "reach").join(
        _document_fingerprints(docs, spans, window, gram)
    )
    candidate_windows = candidates.select("*", F.inline("reach")).select(
        "row_key",
        "length",
        *aliased_columns(
            start="pick - lead",
            phrase="concat_ws(' ', slice(context, pick - lead - context_start + 1, length))",
        ),
    )
    # Windows that extend past the start or end of the text can't be matches.
    in_bounds = checkpoint(
        candidate_windows.filter(
            "if(start < 0, false, size(split(phrase, ' ')) = length)"
        )
    )
    aggregations = aliased_columns(
        positions="sort_array(array_distinct(flatten(collect_set(sequence(start, start + length - 1)))))",
        item_ids="sort_array(array_distinct(flatten(collect_set(item_id))))",
    )
    doc_matches = (
        build_lookup("phrase", "item_id")
        .join(in_bounds)
        .groupBy("row_key")
        .agg(*aggregations)
    )
    return doc_matches.select(
        "row_key",
        *aliased_columns(
            n_hit="bigint(size(positions))",
            spans=_merge_consecutive_positions("positions"),
        ),
        "item_ids",
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, matched word ``spans``, ``item_ids`` and ``contaminated`` per row.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Matching ignores ASCII
    case. Every word in a matched window counts as a hit, regardless of its position or the text's length. Null and
    empty texts have no words, in either input. Duplicate rows and rows with null ids each get a result. A duplicate
    item counts once, and an item with a null id produces hits but is omitted from ``item_ids``. Empty ``docs``
    returns no rows, and an empty ``benchmark`` produces no hits. Other columns are ignored. ``options`` are passed
    to ``benchmark_overlaps``.
    """
    overlaps = benchmark_overlaps(docs, benchmark, **options)
    word_counts = docs.select(
        "doc_id",
        row_key(),
        F.regexp_count(sanitized_text(), F.lit(WORD)).cast("long").alias("n_words"),
    )
    result_cols = aliased_columns(
        n_hit="coalesce(n_hit, 0)",
        spans="coalesce(spans, array())",
        item_ids="coalesce(item_ids, array())",
        contaminated="n_hit IS NOT NULL",
    )
    return word_counts.join(overlaps, "row_key", "left").select(
        "doc_id", "n_words", *result_cols
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows for which ``find_contamination`` reports no hits, with all their columns."""
    return exclude_rows(docs, benchmark_overlaps(docs, benchmark, **options))
