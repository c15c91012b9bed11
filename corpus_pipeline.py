"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input columns, whatever
their names. The first stage drops null and empty texts, and the second drops duplicate rows. Nulls in ids and other
columns pass through, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlens.llm import (
    near_duplicates,
    packing,
    secret_scan,
    weak_supervision,
    winnowing,
)
from launchlens.llm.queries import TEXT_PASSES, load_table
from launchlens.runtime import repartition_small_input, new_work_dir
from launchlens.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return weak_supervision.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``."""
    return winnowing.drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets from every document and recompute ``n_chars`` if the column exists."""
    redacted = secret_scan.redact_secrets(docs, secret_scan.fit_secret_tagger(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a sequence."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output in a shared work directory."""
    work_dir = new_work_dir(spark, "corpus")
    df = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = write_table(
            stage(spark, repartition_small_input(df, TEXT_PASSES), sf_dir),
            work_dir,
            name,
        )
    return df
