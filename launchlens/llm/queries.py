"""Run each corpus operator on a directory of tables with production settings, returning a compact, verifiable result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.functions.numeric import aliased_columns
from launchlens.llm import (
    near_duplicates,
    packing,
    page_differencing,
    quality_classifier,
    resharding,
    toxicity,
    warc_bundles,
    weak_supervision,
    winnowing,
)
from launchlens.runtime import repartition_small_input, new_work_dir
from launchlens.sources.tables import table_path

SHARDS = 40
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.5, 0.7
# Each operator makes several passes over a text.
TEXT_PASSES = 8


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        load_table(spark, data_dir, "documents"), TEXT_PASSES
    )


def _is_held_out() -> Column:
    """Flag the third of the ids that form the holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return (
        load_table(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the neighbouring page it was diffed against."""
    articles = page_differencing.extract_articles(load_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return articles.select(
        "page_id", "url", "text", n_chars, "partner_id", "n_shared_lines"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the documents into 40 shards of roughly equal size and return each document's shard and slot."""
    output_dir = new_work_dir(spark, "shards")
    resharding.reshard(spark, table_path(data_dir, "documents"), output_dir, SHARDS)
    content_cols = aliased_columns(
        size=resharding.document_size(),
        text_crc32="crc32(coalesce(text, ''))",
        law="'bytes'",
    )
    resharded_df = resharding.read_shards(spark, output_dir)
    return resharded_df.select(
        "doc_id",
        *content_cols,
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard")
    )


def quality_rule_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the accuracy-weighted vote of the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = weak_supervision.score_quality(_load_documents(spark, data_dir))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a seekable WARC archive and read each page's record back."""
    archive_dir = new_work_dir(spark, "archive")
    warc_bundles.write_archive(load_table(spark, data_dir, "pages"), archive_dir)
    records = warc_bundles.read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from the byte-level network and whether its label was held out."""
    labels = _training_labels(spark, data_dir, "quality")
    network = quality_classifier.fit_quality_network(
        load_table(spark, data_dir, "documents"), labels
    )
    return _predictions(
        quality_classifier.score_quality(_load_documents(spark, data_dir), network),
        QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score from the learned lexicon and whether its label was held out."""
    model = toxicity.fit_toxicity_model(
        load_table(spark, data_dir, "documents"),
        _training_labels(spark, data_dir, "toxic"),
    )
    return _predictions(
        toxicity.score_toxicity(_load_documents(spark, data_dir), model),
        TOXICITY_THRESHOLD,
    )


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token ids with their checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 1,024-token training sequences."""
    return piece_digests(packing.pack_documents(_load_documents(spark, data_dir)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    contamination_df = winnowing.find_contamination(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    item_cols = aliased_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256)",
    )
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, identified by the smallest id in the cluster."""
    return near_duplicates.near_duplicate_clusters(_load_documents(spark, data_dir))
