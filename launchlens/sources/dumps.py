"""Readers for JSON Lines dumps: ``<category>.jsonl`` (reviews) and ``meta_<category>.jsonl`` (product pages).

A dump may be gzipped. It may also be a directory of part files with the same name, which is recommended
for very large gzipped dumps because a single gzip file isn't splittable across tasks.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from launchlens.functions import strict_json
from launchlens.functions.numeric import aliased_columns
from launchlens.functions.text import strip
from launchlens.sources import files, schemas
from launchlens.sources.parquet import UnreadableInput


@dataclass(frozen=True)
class DumpKind:
    """File naming and schema for a type of dump. ``pattern``, valid in Python and Java, captures the category."""

    name: str
    prefix: str
    pattern: str
    schema: StructType
    required: tuple[str, ...]
    # Map entries promoted to top-level columns, as (column, field, key). Non-string JSON values become null.
    lifted: tuple[tuple[str, str, str], ...] = ()

    @property
    def columns(self) -> StructType:
        """The schema of a parsed line, including promoted map entries."""
        return StructType(
            [
                *self.schema,
                *(StructField(column, StringType()) for column, _, _ in self.lifted),
            ]
        )

    def file_name(self, category: str) -> str:
        return f"{self.prefix}{category}.jsonl"

    def category_of(self, file_name: str) -> str | None:
        """Extract the category from a file name, or return None if it doesn't match this dump type."""
        match = re.match(self.pattern, file_name)
        return match.group(1) if match else None

    def category(self) -> Column:
        """Extract the category from the ``file_name`` column; null if it doesn't match this dump type."""
        return F.when(
            F.col("file_name").rlike(self.pattern),
            F.regexp_extract("file_name", self.pattern, 1),
        )

    def usable(self) -> Column:
        """Return a predicate that checks that all required fields are non-null."""
        return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in self.required))


REVIEW_DUMPS = DumpKind(
    name="reviews",
    prefix="",
    pattern=r"(?s)\A(?!.*meta)(.*)\.jsonl(?!.)",
    schema=schemas.REVIEWS,
    required=("parent_asin", "timestamp"),
)
PAGE_DUMPS = DumpKind(
    name="meta",
    prefix="meta_",
    pattern=r"(?s)\Ameta_(.*)\.jsonl(?!.)",
    schema=schemas.PAGES,
    required=("parent_asin",),
    lifted=(("brand", "details", "Brand"),),
)


def find_dumps(spark: SparkSession, raw_dir: str, kind: DumpKind) -> dict[str, str]:
    """Map each dump's name, without any '.gz' suffix, to its path. Uncompressed files take precedence."""
    if not files.exists(spark, raw_dir):
        raise FileNotFoundError(f"The download folder {raw_dir} doesn't exist.")
    dump_paths = {}
    for entry in files.list_names(spark, raw_dir):
        name = entry.removesuffix(".gz")
        if kind.category_of(name) is not None:
            dump_paths.setdefault(name, f"{raw_dir}/{entry}")
    return dump_paths


def read_lines(spark: SparkSession, dump_paths: Mapping[str, str]) -> DataFrame:
    """Read every ``line`` of the dumps, including blank lines, with its ``dump_paths`` key as ``file_name``."""

    def read_dump(name: str, path: str) -> DataFrame:
        lines = spark.read.text(files.escape_glob(path), lineSep="\n")
        if not files.input_sizes(lines, 1) and files.total_bytes(spark, path):
            raise UnreadableInput(
                f"Cannot read {path}: Spark skips files whose names start with '_' or '.'."
            )
        # Parsing is far more expensive than decompression, so rebalance gzipped input first.
        balanced = lines.hint("rebalance") if path.endswith(".gz") else lines
        return balanced.select(*aliased_columns(file_name=F.lit(name), line="value"))

    return reduce(
        DataFrame.union, (read_dump(name, path) for name, path in dump_paths.items())
    )


def _with_record(lines: DataFrame, kind: DumpKind) -> DataFrame:
    parsed = lines.withColumn("parsed", strict_json.parse_line("line", kind.schema))
    return parsed.withColumn(
        "record", strict_json.validated_object(F.col("parsed"), "line")
    )


def parse_lines(lines: DataFrame, kind: DumpKind) -> DataFrame:
    """Parse each line into file_name, category, ``kind.columns`` and a ``usable`` flag.

    A line is usable if it is a single complete JSON object with all required fields.
    The raw ``line`` is retained only for unusable rows.
    """
    map_entries = {
        name: F.try_variant_get(f"record.{field}", f"$.{key}", "variant")
        for name, field, key in kind.lifted
    }
    records = _with_record(lines, kind).select(
        "file_name",
        kind.category().alias("category"),
        *strict_json.typed_fields(F.col("record"), kind.schema),
        *(
            strict_json.typed(entry, StringType()).alias(column)
            for column, entry in map_entries.items()
        ),
        "line",
    )
    return records.withColumns(
        {"usable": kind.usable(), "line": F.when(~kind.usable(), F.col("line"))}
    )


def pair_files_by_category(lines: DataFrame) -> DataFrame:
    """Return each category's review file and product page file, their line counts, and whether both exist."""
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("lines"))
    dump_files = line_counts.select(
        "*",
        *aliased_columns(
            category=F.coalesce(REVIEW_DUMPS.category(), PAGE_DUMPS.category()),
            holds_pages=PAGE_DUMPS.category().isNotNull(),
        ),
    ).filter("category IS NOT NULL")
    return dump_files.groupBy("category").agg(
        *aliased_columns(
            review_file="max(file_name) FILTER (WHERE NOT holds_pages)",
            meta_file="max(file_name) FILTER (WHERE holds_pages)",
            review_lines="sum(if(holds_pages, 0, lines))",
            meta_lines="sum(if(holds_pages, lines, 0))",
            paired="count(*) = 2",
        )
    )


def line_quality(lines: DataFrame) -> DataFrame:
    """Count each dump's usable lines and the lines that ingestion would reject, by reason."""
    counts = aliased_columns(
        lines="count(*)",
        usable="count_if(usable)",
        blank="count_if(blank)",
        malformed="count_if(NOT is_object AND NOT blank)",
        incomplete="count_if(is_object AND NOT usable)",
    )

    def classify_lines(kind: DumpKind) -> DataFrame:
        records = _with_record(lines.filter(kind.category().isNotNull()), kind)
        flags = aliased_columns(
            blank=strip("line") == "", is_object="record IS NOT NULL"
        )
        parsed = records.select(
            "file_name", *strict_json.typed_fields(F.col("record"), kind.schema), *flags
        )
        return parsed.select(
            "file_name",
            *aliased_columns(kind=F.lit(kind.name), usable=kind.usable()),
            "blank",
            "is_object",
        )

    return (
        classify_lines(REVIEW_DUMPS)
        .union(classify_lines(PAGE_DUMPS))
        .groupBy("file_name", "kind")
        .agg(*counts)
    )
