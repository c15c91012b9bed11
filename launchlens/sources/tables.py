"""Read and write input and output tables, each stored as ``<folder>/<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from launchlens.sources import files, schemas
from launchlens.sources.parquet import (
    UnreadableInput,
    read_parquet,
    nullify_nan_ratings,
)


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Snappy-compressed Parquet table in parallel and return a DataFrame that reads it back.

    Overwrites any existing table with the same name without affecting the rest of the directory.
    """
    path = table_path(folder, name)
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        path,
        mode="overwrite",
        compression="snappy",
        partitionBy=list(partition_by) or None,
    )
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    # An empty partitioned write produces no data files, so rewrite it unpartitioned to preserve the schema.
    return (
        write_table(df.limit(0), folder, name)
        if partition_by and not files.input_sizes(written, 1)
        else written
    )


def read_table(
    spark: SparkSession, folder: str, name: str, required_cols: Sequence[str] = ()
) -> DataFrame:
    """Read a table written by ``write_table``, using the schema stored in its files."""
    return read_parquet(spark, table_path(folder, name), required_cols)


def _load(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    path = table_path(data_dir, name)
    if not files.exists(spark, path):
        raise UnreadableInput(f"The table {path} doesn't exist.")
    return spark.read.schema(schema).parquet(path)


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawled reviews, replacing NaN ratings with null."""
    return nullify_nan_ratings(_load(spark, data_dir, "reviews", schemas.REVIEWS))


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product metadata, one row per product page."""
    return _load(spark, data_dir, "product_meta", schemas.PAGES)


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review feed, one row per delivery of a review."""
    return _load(spark, data_dir, "review_feed", schemas.FEED)


def load_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw dump contents, one row per line."""
    return _load(spark, data_dir, "dump_lines", schemas.DUMP_LINES)


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sentiment lexicon, one row per token."""
    return _load(spark, data_dir, "sentiment_lexicon", schemas.LEXICON)


def load_informal_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews posted from the mobile app, replacing NaN ratings with null."""
    return nullify_nan_ratings(
        _load(spark, data_dir, "informal_reviews", schemas.INFORMAL_REVIEWS)
    )


def load_extras(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Load the emoticon, emoji and idiom lexicon, or return None if the table doesn't exist."""
    table_exists = files.exists(spark, table_path(data_dir, "sentiment_extras"))
    return (
        _load(spark, data_dir, "sentiment_extras", schemas.EXTRAS)
        if table_exists
        else None
    )
