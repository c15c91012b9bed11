"""Round-trip CSV I/O that preserves line breaks, quotes, surrounding whitespace and leading zeros."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from launchlens.sources.files import escape_glob

# RFC 4180 quoting. An explicit line separator prevents carriage returns inside values from being rewritten.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files aren't splittable across tasks, so cap the rows per file.
ROWS_PER_FILE = 500_000


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType))


def write_csv(df: DataFrame, folder: str, name: str) -> None:
    """Overwrite ``<folder>/<name>`` with CSV part files. Arrays, maps and structs are serialized as JSON."""
    serialized = df.withColumns(
        {field.name: F.to_json(field.name) for field in df.schema if _is_nested(field)}
    )
    serialized.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        f"{folder}/{name}", mode="overwrite"
    )


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read the output of ``write_csv`` using the original DataFrame's schema.

    A malformed record or a header that doesn't match the schema fails the job instead of producing nulls.
    """
    nested_cols: dict[str, Column] = {
        field.name: F.from_json(field.name, field.dataType)
        for field in schema
        if _is_nested(field)
    }
    csv_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in nested_cols else f.dataType)
            for f in schema
        ]
    )
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # Nulls are written as empty fields and empty strings as "". The reader only distinguishes them if
    # nullValue is a non-empty sentinel, which must not occur in the data.
    return (
        reader.schema(csv_schema)
        .csv(escape_glob(f"{folder}/{name}"), nullValue=uuid.uuid4().hex)
        .withColumns(nested_cols)
    )
