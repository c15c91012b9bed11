"""Shared helpers for the corpus operators: row keys, row exclusion and sampling.

A document DataFrame has ``doc_id`` and ``text`` columns. Operators select the columns they need before adding
their own, so extra input columns can't cause name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.llm.rare_keys import bloom_filter_join
from launchlens.runtime import checkpoint

_SAMPLE_HASH_RANGE = 2**53


def sanitized_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def row_key() -> Column:
    """Build a 16-byte join key from the document id and text, so joins work with null and duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat(doc_id, F.lit(":"), sanitized_text()))).alias(
        "row_key"
    )


def keyed_rows(df: DataFrame) -> DataFrame:
    """Return each document's ``row_key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return df.select(row_key(), F.struct("*").alias("row"))


def exclude_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join the documents with ``keys_df`` on ``row_key``, preserving their original columns."""
    return bloom_filter_join(
        keyed_rows(df), keys_df.select("row_key").distinct(), "row_key", "anti"
    ).select("row.*")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by content hash, independent of row order and partitioning."""
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_HASH_RANGE))
    # Pre-filter so that each partition doesn't have to send a full sample of its own.
    fraction = min(1.0, 4 * max_rows / max(df.count(), 1))
    return (
        df.filter(row_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )


def labelled_sample(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_rows`` documents, ignoring labels other than 0 and 1."""
    valid_df = labels_df.select("doc_id", F.col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sampled_df = checkpoint(bounded_sample(valid_df, max_rows))
    joined_df = docs_df.select("doc_id", sanitized_text().alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )
    # Keep one text per (doc_id, label) so that duplicate ids can't push the sample past max_rows.
    return (
        joined_df.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )
