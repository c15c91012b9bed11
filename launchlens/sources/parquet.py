"""Readers for external Parquet files that may have schema drift or inconsistent epoch units."""

from collections.abc import Mapping, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, LongType, StructField, StructType

from launchlens.functions.epoch import to_millis
from launchlens.functions.numeric import nan_to_null


class UnreadableInput(Exception):
    """Raised when an input is missing, is corrupt or lacks a required column."""


def read_parquet(
    spark: SparkSession,
    path: str,
    required_cols: Sequence[str] = (),
    type_overrides: Mapping[str, DataType] | None = None,
) -> DataFrame:
    """Read Parquet with schema merging, check for ``required_cols`` and apply ``type_overrides``."""
    try:
        df = spark.read.option("mergeSchema", True).parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        raise UnreadableInput(
            f"Cannot read {path} as Parquet: {_first_line(error)}"
        ) from error
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise UnreadableInput(f"{path} lacks the column(s) {', '.join(missing_cols)}.")
    if not type_overrides:
        return df
    fields = [
        StructField(field.name, type_overrides.get(field.name, field.dataType))
        for field in df.schema
    ]
    return spark.read.schema(StructType(fields)).parquet(path)


def _first_line(error: Exception) -> str:
    message = (
        error.java_exception.getMessage() if isinstance(error, Py4JJavaError) else error
    )
    return str(message).partition("\n")[0]


def nullify_nan_ratings(reviews: DataFrame) -> DataFrame:
    """Replace NaN ratings with null, the library's representation of a missing rating."""
    return (
        reviews.withColumn("rating", nan_to_null("rating"))
        if "rating" in reviews.columns
        else reviews
    )


def read_review_files(
    spark: SparkSession, units_by_path: Mapping[str, str]
) -> DataFrame:
    """Read and union raw review datasets, normalizing ``timestamp`` to epoch milliseconds.

    ``units_by_path`` gives each dataset's epoch unit. Units are declared rather than inferred because
    small values are valid timestamps in every unit. Columns missing from a dataset are filled with null.
    """
    dfs = [
        read_parquet(
            spark, path, ["parent_asin", "timestamp"], {"timestamp": LongType()}
        ).withColumn("timestamp", to_millis("timestamp", unit))
        for path, unit in units_by_path.items()
    ]
    return nullify_nan_ratings(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )
    )


def select_available(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order, skipping any that are missing from the DataFrame."""
    return df.select(*(name for name in columns if name in df.columns))
