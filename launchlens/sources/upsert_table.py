"""A Parquet table that is updated through versioned change batches.

Each batch is written to its own folder and is committed once its ``_SUCCESS`` marker exists. Partial writes are
therefore invisible, replayed batches are skipped, and write cost scales with the batch rather than the table.
Changes are merged into the latest snapshot on read. When there are too many folders, the newest are compacted
along with older ones no larger than their combined size, so a row is rewritten only as often as the table doubles.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from launchlens.operators.joins import Lookup, latest_per_key
from launchlens.sources import files

# Takes the snapshot and subsequent changes, which carry their batch version in VERSION_COLUMN. Compaction requires
# that the result of merging changes into an empty snapshot is equivalent to the original changes.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
VERSION_COLUMN = "_version"

MAX_CHANGE_FOLDERS = 24
NUM_BUCKETS = 4096
_BUCKET_COLUMN = "_bucket"
# A folder holds a single batch, a compacted version range (<last>-since-<first>), or a full snapshot.
_FOLDER_NAME_PATTERN = re.compile(r"(\d+)-(?:changes|since-(\d+)|(snapshot))")


class _VersionFolder(NamedTuple):
    last: int
    first: int
    name: str


def replace_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that upserts by key, keeping the row from the latest batch."""

    def merge(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        latest = latest_per_key(changes, keys, VERSION_COLUMN).drop(VERSION_COLUMN)
        return latest.unionByName(snapshot.join(changes, list(keys), "anti"))

    return merge


class UpsertTable:
    """A single-writer table stored in ``folder``. Its initial rows come from ``base``, which is read in place.

    With ``bucket_by``, files are sorted by a hash bucket of those columns, so reading a few keys skips the row
    groups and pages of all other buckets. Files are never deleted, because reads may be in progress; ``superseded``
    lists the folders that can be cleaned up.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: MergeFunction,
        base: DataFrame | None = None,
        bucket_by: Sequence[str] = (),
        max_change_folders: int = MAX_CHANGE_FOLDERS,
    ):
        self.spark = spark
        self.folder = folder
        self.merge = merge
        self.base = base
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.bucket_by = list(bucket_by)
        self.max_change_folders = max_change_folders

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((folder.last for folder in self._live()), default=-1)

    def commit(self, version: int, compute_changes: Callable[[], DataFrame]) -> None:
        """Compute and write batch ``version`` unless it is already committed. Versions must be increasing."""
        if version > self.version():
            self._write(compute_changes(), f"{version:08}-changes")
        live_folders = self._live()
        if sum(folder.first >= 0 for folder in live_folders) >= self.max_change_folders:
            self._fold(live_folders)

    def replace(self, version: int, compute_snapshot: Callable[[], DataFrame]) -> None:
        """Replace all rows with a new snapshot unless ``version`` is already committed."""
        if version > self.version():
            self._write(compute_snapshot(), f"{version:08}-snapshot")

    def compact(self) -> None:
        """Write the current rows as a snapshot, a plain Parquet table that needs no merging."""
        if any(folder.first >= 0 for folder in self._live()):
            self._write(self.read(), f"{self.version():08}-snapshot")

    def read(self, only: Lookup | None = None) -> DataFrame:
        """Read the latest version, optionally filtering to the keys in ``only`` before merging."""
        live_folders, buckets = self._live(), None
        if only and only.keys == self.bucket_by:
            buckets = [
                bucket
                for (bucket,) in only.table.select(self._bucket()).distinct().collect()
            ]

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return only.join(df, "semi").select(*df.columns) if only else df

        snapshot_names = [folder.name for folder in live_folders if folder.first < 0]
        snapshot = filter_by_keys(
            self._load(snapshot_names, buckets)
            if snapshot_names or self.base is None
            else self.base
        )
        change_folders = [folder for folder in live_folders if folder.first >= 0]
        return (
            self.merge(
                snapshot, filter_by_keys(self._versioned(change_folders, buckets))
            )
            if change_folders
            else snapshot
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by a committed batch."""
        return self._load([f"{version:08}-changes"])

    def superseded(self) -> list[str]:
        """List the folders that are no longer needed to read the table or replay the last batch."""
        live_folders = self._live()
        unused = (
            folder
            for folder in self._folders()
            if any(live.first <= folder.last < live.last for live in live_folders)
        )
        return sorted(f"{self.folder}/{folder.name}" for folder in unused)

    def _folders(self) -> list[_VersionFolder]:
        """List all folders, newest first, breaking ties by widest version range. Snapshots start at version -1."""
        matches = filter(
            None,
            map(
                _FOLDER_NAME_PATTERN.fullmatch,
                files.list_names(self.spark, self.folder),
            ),
        )
        folders = (
            _VersionFolder(int(m[1]), -1 if m[3] else int(m[2] or m[1]), m[0])
            for m in matches
        )
        return sorted(folders, key=lambda folder: (-folder.last, folder.first))

    def _live(self) -> list[_VersionFolder]:
        """Return the minimal set of committed folders that covers every batch, newest first."""
        live_folders = []
        for folder in self._folders():
            uncovered = not live_folders or folder.last < live_folders[-1].first
            if uncovered and files.exists(
                self.spark, f"{self.folder}/{folder.name}/_SUCCESS"
            ):
                live_folders.append(folder)
        return live_folders

    def _fold(self, live_folders: Sequence[_VersionFolder]) -> None:
        sizes = [
            files.total_bytes(self.spark, f"{self.folder}/{folder.name}")
            for folder in live_folders
        ]
        num_to_compact = min(max(self.max_change_folders // 2, 2), len(live_folders))
        while num_to_compact < len(live_folders) and sizes[num_to_compact] <= sum(
            sizes[:num_to_compact]
        ):
            num_to_compact += 1
        newest = live_folders[0]
        oldest = live_folders[num_to_compact - 1]
        if oldest.first < 0 or (
            num_to_compact == len(live_folders) and self.base is None
        ):
            self.compact()
        elif num_to_compact > 1:
            compacted = self.merge(
                self._load([]), self._versioned(live_folders[:num_to_compact])
            )
            self._write(compacted, f"{newest.last:08}-since-{oldest.first:08}")

    def _bucket(self) -> Column:
        keys = (F.col(key).cast(self.schema[key].dataType) for key in self.bucket_by)
        return F.pmod(F.hash(*keys), F.lit(NUM_BUCKETS))

    def _versioned(
        self, folders: Sequence[_VersionFolder], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        dfs = (
            self._load([folder.name], buckets).withColumn(
                VERSION_COLUMN, F.lit(folder.last)
            )
            for folder in folders
        )
        return reduce(DataFrame.union, dfs)

    def _load(
        self, folder_names: Sequence[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        paths = [f"{self.folder}/{name}" for name in folder_names]
        if not paths or buckets == []:
            return self.spark.createDataFrame([], self.schema).limit(0)
        if buckets is None or 2 * len(buckets) > NUM_BUCKETS:
            return self.spark.read.schema(self.schema).parquet(*paths)
        bucketed = self.spark.read.schema(
            StructType([*self.schema]).add(_BUCKET_COLUMN, "integer")
        ).parquet(*paths)
        return bucketed.filter(
            f"{_BUCKET_COLUMN} IN ({', '.join(map(str, buckets))})"
        ).drop(_BUCKET_COLUMN)

    def _write(self, df: DataFrame, folder_name: str) -> None:
        if self.bucket_by:
            bucketed = df.withColumn(_BUCKET_COLUMN, self._bucket()).hint(
                "rebalance", _BUCKET_COLUMN
            )
            df = bucketed.sortWithinPartitions(_BUCKET_COLUMN, *self.bucket_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.folder}/{folder_name}", mode="overwrite")
