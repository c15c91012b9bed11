"""Spark session setup and shared job utilities for checkpointing, concurrency and logging."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from launchlens.sources import files

log = logging.getLogger("launchlens")

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column operation takes longer than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
CONCURRENT_JOBS = 8
# Size of a small Parquet row group, the smallest unit of a file that a task can read.
_ROW_GROUP_BYTES = 32 * 1024**2
# Up to this size, processing text in a single task is faster than shuffling it.
_NEGLIGIBLE_BYTES = 12 * 1024**2


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Memory and partition counts are left to the deployment."""
    builder = SparkSession.builder.appName("launchlens").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), setting it on the SparkContext if needed.

    If none is configured, local sessions use a temporary directory and other sessions raise an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="launchlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for the outputs of one run."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Checkpoint the DataFrame as compressed Parquet to allow column and partition pruning downstream."""
    path = new_work_dir(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_small_input(df: DataFrame, passes: int) -> DataFrame:
    """Repartition before expensive passes over text if the input has too few splits to use every core.

    Large inputs, and inputs too small to justify a shuffle, are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = files.input_sizes(df, cores)
    leaves_cores_idle = (
        len(file_sizes) < cores and sum(file_sizes) < cores * _ROW_GROUP_BYTES
    )
    return (
        df.repartition(cores)
        if leaves_cores_idle and sum(file_sizes) * passes > _NEGLIGIBLE_BYTES
        else df
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of ``spark`` plus SQL overrides, leaving ``spark`` unaffected."""
    new_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | settings
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    return new_session


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def log_summary(title: str, summary: DataFrame) -> list[Row]:
    """Collect a summary to the driver, then log and return its rows. Its row count must not grow with the data."""
    rows = summary.collect()
    for row in rows:
        log.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
    return rows
