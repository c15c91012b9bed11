"""Archive pages as WARC records in seekable Zstandard bundles, and read them back by full scan or by record id.

An archive is a folder with ``bundles``, which any Zstandard tool can decompress to plain WARC, and a Parquet ``index``
that maps each record id to its bundle, frame and offset within the frame. Each task attempt uses unique bundle names,
and Spark commits the index rows of only one attempt, so orphaned files from a lost executor are never read.

Tasks access the bundles through PyArrow, which supports shared mounts, HDFS, S3 and GCS.
"""

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from launchlens.llm.batches import Rows, map_rows
from launchlens.llm.rare_keys import bloom_filter_join
from launchlens.llm.seekable_zstd import SeekableReader, SeekableWriter
from launchlens.llm.warc_records import Capture, Record, format_record, parse_record
from launchlens.runtime import checkpoint
from launchlens.sources import files

# Fetching a record decompresses one frame of FRAME_BYTES. A bundle is closed once its file reaches BUNDLE_BYTES.
FRAME_BYTES = 256 * 1024
BUNDLE_BYTES = 128 * 1024**2

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and, for revisits, the ``original`` page it refers to."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    captures = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload
    )
    # Deduplicate on SHA-256, since a crafted SHA-1 collision would lose a payload.
    hashed = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    groups = hashed.where(F.length("payload") >= min_revisit_bytes).groupBy("content")
    latest_pages = groups.agg(
        F.count("*").alias("copies"), F.max(F.struct("page_id", "url")).alias("newest")
    )
    joined = bloom_filter_join(
        hashed, latest_pages.where("copies > 1").drop("copies"), "content", "left"
    )
    return joined.selectExpr(
        "page_id",
        "url",
        "payload",
        "if(newest.page_id <=> page_id, NULL, newest) AS original",
    )


def _write(
    pages: Rows, folder_uri: str, date: str, frame_bytes: int, bundle_bytes: int
) -> Rows:
    fs, folder = FileSystem.from_uri(folder_uri)
    for first_page in pages:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with fs.open_output_stream(f"{folder}/{bundle}", compression=None) as stream:
            writer = SeekableWriter(stream, frame_bytes)
            for page_id, url, payload, original in chain([first_page], pages):
                revisit_target = Capture(**original) if original else None
                record_id, record = format_record(
                    Capture(page_id, url), payload, date, revisit_target
                )
                yield record_id, page_id, bundle, *writer.append(record)
                if stream.tell() >= bundle_bytes:
                    break
            writer.finish()


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``. The folder must not already contain an archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the
    response record and the rest become revisit records. Null html is an empty payload, a null id ranks lowest, and
    control characters in URLs are percent-encoded. Rows tied for the largest id are all responses, and a duplicate
    row is written again with the same record id. A page larger than a frame gets its own frame. Empty input produces
    an empty archive, and other columns are ignored. Records are dated ``captured_at``, which defaults to now.
    """
    spark = pages.sparkSession
    files.make_folder(spark, f"{folder}/bundles")
    write_partition = partial(
        _write,
        folder_uri=files.qualify_path(spark, f"{folder}/bundles"),
        date=(captured_at or dt.datetime.now())
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    map_rows(
        _with_revisit_targets(pages, min_revisit_bytes), write_partition, INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index: ``record_id``, ``page_id``, ``bundle``, ``frame`` and ``offset`` within the frame."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


@contextmanager
def _open_bundle(folder_uri: str, bundle: str) -> Iterator[SeekableReader]:
    fs, folder = FileSystem.from_uri(folder_uri)
    with fs.open_input_file(f"{folder}/{bundle}") as file:
        yield SeekableReader(file)


def _scan_bundles(rows: Rows, folder_uri: str) -> Iterator[Record]:
    for (bundle,) in rows:
        with _open_bundle(folder_uri, bundle) as reader:
            for content in map(reader.frame, range(reader.frames)):
                offset = 0
                while offset < len(content):
                    record, offset = parse_record(content, offset)
                    yield record


def _seek_records(rows: Rows, folder_uri: str) -> Iterator[Record]:
    for bundle, bundle_rows in groupby(rows, itemgetter(0)):
        with _open_bundle(folder_uri, bundle) as reader:
            for frame, frame_rows in groupby(bundle_rows, itemgetter(1)):
                content = reader.frame(frame)
                yield from (
                    parse_record(content, offset)[0] for _, _, offset in frame_rows
                )


def _read_records(
    locations: DataFrame, reader: Callable[[Rows, str], Iterator[Record]], folder: str
) -> DataFrame:
    folder_uri = files.qualify_path(locations.sparkSession, f"{folder}/bundles")
    return map_rows(locations, lambda rows: reader(rows, folder_uri), RECORD_SCHEMA)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records, with the columns of ``RECORD_SCHEMA``. Payloads are verified against their digests."""
    bundles = checkpoint(read_index(spark, folder).select("bundle").distinct())
    return _read_records(
        bundles.repartitionByRange(max(bundles.count(), 1), "bundle"),
        _scan_bundles,
        folder,
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch records by ``record_id``, reading only the frames that contain them."""
    locations = read_index(record_ids.sparkSession, folder).join(
        record_ids.select("record_id"), "record_id", "semi"
    )
    by_frame = locations.select("bundle", "frame", "offset").repartition(
        "bundle", "frame"
    )
    return _read_records(
        by_frame.sortWithinPartitions("bundle", "frame"), _seek_records, folder
    )
