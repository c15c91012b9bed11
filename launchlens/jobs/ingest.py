"""Ingest a directory of JSON Lines dumps into typed Parquet tables, and export paired categories to CSV.

Each dump kind is parsed once, into ``<out>/<kind>/usable=true`` (the raw table) and ``usable=false`` (rejected
lines), both partitioned by source file. A file is marked as ingested only after its partitions are written, and
reprocessing a file overwrites them, so reruns are idempotent.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from launchlens.config import PRODUCT_COL
from launchlens.functions.numeric import aliased_columns
from launchlens.operators.summaries import label_rows
from launchlens.runtime import run_concurrently, log, clone_session
from launchlens.sources import csv_files, dumps, files
from launchlens.sources.dumps import PAGE_DUMPS, REVIEW_DUMPS, DumpKind

# An interrupted run has to reprocess at most this many files.
FILES_PER_WRITE = 16
DUMP_KINDS = (REVIEW_DUMPS, PAGE_DUMPS)

_INGEST_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of rejecting the whole line.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let each task write its usable and rejected partitions concurrently to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def raw_table_path(out_dir: str, kind: DumpKind) -> str:
    """Return the location of the raw table, for jobs that take a path."""
    return f"{out_dir}/{kind.name}/usable=true"


def ingest_dumps(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    kind: DumpKind,
    categories: Sequence[str] | None = None,
) -> list[str]:
    """Ingest the pending dumps of one kind, for all categories by default, and return their file names.

    A file that Spark would silently skip fails the job and is never marked as ingested.
    """
    table_dir = f"{out_dir}/{kind.name}"
    marker_dir = f"{out_dir}/{kind.name}/_ingested"
    dump_files = dumps.find_dumps(spark, raw_dir, kind)
    files.make_folder(spark, marker_dir)
    requested_files = (
        dump_files if categories is None else map(kind.file_name, categories)
    )
    pending_files = sorted(
        set(requested_files) - set(files.list_names(spark, marker_dir))
    )
    log.info(
        "Ingesting %d of %d %s files", len(pending_files), len(dump_files), kind.name
    )

    ingest_session = clone_session(spark, _INGEST_SETTINGS)
    for file_names in batched(pending_files, FILES_PER_WRITE):
        parsed_df = dumps.parse_lines(
            dumps.read_lines(
                ingest_session, {name: dump_files[name] for name in file_names}
            ),
            kind,
        )
        writer = parsed_df.write.option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("usable", "file_name")
        writer.parquet(table_dir, mode="overwrite")
        for name in file_names:
            files.touch(spark, f"{marker_dir}/{name}")
    return pending_files


def _read_raw_table(spark: SparkSession, out_dir: str, kind: DumpKind) -> DataFrame:
    source_fields = [
        StructField(name, StringType()) for name in ("category", "line", "file_name")
    ]
    schema = StructType(
        [*kind.columns, *source_fields, StructField("usable", BooleanType())]
    )
    return spark.read.schema(schema).parquet(f"{out_dir}/{kind.name}")


def raw_table(spark: SparkSession, out_dir: str, kind: DumpKind) -> DataFrame:
    """Read the usable lines as typed rows, with their category and file_name."""
    return (
        _read_raw_table(spark, out_dir, kind)
        .filter("usable")
        .select("category", *kind.columns.names, "file_name")
    )


def read_category_partition(
    spark: SparkSession, out_dir: str, kind: DumpKind, category: str
) -> DataFrame:
    """Read one category's partition of the raw table, selecting only the source schema's fields."""
    partition_df = raw_table(spark, out_dir, kind).filter(
        F.col("file_name") == kind.file_name(category)
    )
    return partition_df.select(*kind.schema.names)


def rejected_lines(spark: SparkSession, out_dir: str, kind: DumpKind) -> DataFrame:
    """Read the rejected lines, unmodified, with their file_name."""
    return (
        _read_raw_table(spark, out_dir, kind)
        .filter("NOT usable")
        .select("file_name", "line")
    )


def flatten_reviews(raw_df: DataFrame) -> DataFrame:
    """Flatten raw reviews for tools without array support, replacing the images with their count."""
    flattened_df = raw_df.drop("file_name").withColumn("images", F.array_size("images"))
    return flattened_df.withColumnRenamed("images", "image_count")


def flatten_pages(raw_df: DataFrame) -> DataFrame:
    """Flatten raw pages for tools without array support, replacing nested fields with their sizes and the brand."""
    scalar_cols = [
        "category",
        PRODUCT_COL,
        "main_category",
        "title",
        "store",
        "average_rating",
        "rating_number",
        "price",
    ]
    size_cols = aliased_columns(
        feature_count="array_size(features)",
        description_count="array_size(description)",
        image_count="array_size(images)",
        video_count="array_size(videos)",
        detail_count="array_size(map_keys(details))",
    )
    return raw_df.select(*scalar_cols, *size_cols, "brand")


def find_paired_categories(spark: SparkSession, raw_dir: str) -> list[str]:
    """Return the categories that have both a review file and a page file in ``raw_dir``."""
    category_sets = [
        set(map(kind.category_of, dumps.find_dumps(spark, raw_dir, kind)))
        for kind in DUMP_KINDS
    ]
    return sorted(set.intersection(*category_sets))


def ingest_paired(spark: SparkSession, raw_dir: str, out_dir: str) -> list[str]:
    """Ingest both files of each paired category and return those categories. No other file is read."""
    categories = find_paired_categories(spark, raw_dir)
    run_concurrently(
        spark,
        [
            partial(ingest_dumps, spark, raw_dir, out_dir, kind, categories)
            for kind in DUMP_KINDS
        ],
    )
    return categories


def export_categories(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Write ``<out>/csv/<category>_reviews`` and ``<category>_meta`` for each category that has both files.

    Returns one row of summary statistics per CSV, computed by reading it back.
    """
    categories = ingest_paired(spark, raw_dir, out_dir)

    def export_category(category: str, kind: DumpKind) -> DataFrame:
        csv_dir = f"{out_dir}/csv"
        name = f"{category}_{kind.name}"
        csv_files.write_csv(
            read_category_partition(spark, out_dir, kind, category), csv_dir, name
        )
        return _sizes(
            csv_files.read_csv(spark, csv_dir, name, kind.schema), category, kind
        )

    size_dfs = run_concurrently(
        spark,
        [
            partial(export_category, category, kind)
            for category in categories
            for kind in DUMP_KINDS
        ],
    )
    # Add a placeholder row per CSV so that empty exports still appear in the result.
    placeholder_df = label_rows(spark, category=categories).select(
        F.col("category").cast("string"),
        F.explode(F.lit([kind.name for kind in DUMP_KINDS])).alias("kind"),
        *aliased_columns(
            parent_asin="string(NULL)", title_chars="0", text_chars="0", rows="0"
        ),
    )
    agg_exprs = aliased_columns(
        row_count="sum(rows)",
        products=F.count_distinct(PRODUCT_COL),
        first_product=F.min(PRODUCT_COL),
        title_chars="sum(title_chars)",
        text_chars="sum(text_chars)",
    )
    return (
        reduce(DataFrame.union, size_dfs, placeholder_df)
        .groupBy("category", "kind")
        .agg(*agg_exprs)
    )


def _sizes(df: DataFrame, category: str, kind: DumpKind) -> DataFrame:
    text_chars = "length(text)" if "text" in df.columns else "0"
    group_cols = aliased_columns(category=F.lit(category), kind=F.lit(kind.name))
    return df.select(
        *group_cols,
        PRODUCT_COL,
        *aliased_columns(title_chars="length(title)", text_chars=text_chars, rows="1"),
    )
