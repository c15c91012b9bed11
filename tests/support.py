"""Test helpers for building small synthetic tables and asserting DataFrame equality."""

import datetime as dt
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from launchlens.plans.directory import all_queries
from launchlens.runtime import CONCURRENT_JOBS
from launchlens.sources import schemas

TABLE_SCHEMAS = {
    "reviews": schemas.REVIEWS,
    "product_meta": schemas.PAGES,
    "review_feed": schemas.FEED,
    "dump_lines": schemas.DUMP_LINES,
    "sentiment_lexicon": schemas.LEXICON,
    "sentiment_extras": schemas.EXTRAS,
    "informal_reviews": schemas.INFORMAL_REVIEWS,
}
MS_PER_DAY = 86_400_000

# Disable automatic broadcast joins and partition coalescing so small tables exercise the large-data code paths.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_lexicon_entry(
    token: str, valence: float = 0.0, boost: float = 0.0, negates: bool = False
) -> dict:
    return {"token": token, "valence": valence, "boost": boost, "negates": negates}


_VALENCES = {
    "good": 1.9,
    "great": 3.1,
    "love": 3.2,
    "bad": -2.5,
    "awful": -2.0,
    "pésimo": -2.3,
}
_BOOSTS = {"very": 0.293, "so": 0.293, "slightly": -0.293}
LEXICON = [
    *(make_lexicon_entry(token, valence=value) for token, value in _VALENCES.items()),
    *(make_lexicon_entry(token, boost=value) for token, value in _BOOSTS.items()),
    *(
        make_lexicon_entry(token, negates=True)
        for token in ("not", "never", "isn't", "without")
    ),
]


def data_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def to_epoch_millis(utc_time: str) -> int:
    return round(
        dt.datetime.fromisoformat(utc_time).replace(tzinfo=dt.UTC).timestamp() * 1_000
    )


def review(
    product: str, day: float = 0, start: str = "2019-01-01", **overrides
) -> dict:
    """Build a synthetic review timestamped ``day`` days after ``start``."""
    defaults = {
        "parent_asin": product,
        "asin": product,
        "user_id": "user",
        "rating": 5.0,
        "title": "",
        "text": "",
    }
    timestamp = to_epoch_millis(start) + round(day * MS_PER_DAY)
    return (
        defaults
        | {"timestamp": timestamp, "helpful_vote": 0, "verified_purchase": True}
        | overrides
    )


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = schemas.REVIEWS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except the lexicon, which defaults to LEXICON."""
    folder.mkdir(parents=True, exist_ok=True)
    tables = {"sentiment_lexicon": LEXICON, **tables}
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_queries(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> dict[str, Future[pa.Table]]:
    """Return a future for each named query. They run concurrently because one small query leaves most cores idle."""

    def run_query(name: str) -> pa.Table:
        return all_queries()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def _normalise_value(value):
    """Normalise a value for cross-engine comparison: timestamps become naive UTC and nested values become tuples."""
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return _normalise_value(list(value.values()))
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    rounded_floats = [
        round(value, 7)
        for value in row
        if isinstance(value, float) and not math.isnan(value)
    ]
    return (
        repr([0.0 if isinstance(value, float) else value for value in row]),
        rounded_floats,
    )


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by content."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(map(_normalise_value, table.to_pylist()), key=_row_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, including duplicates. Ignores row order; float tolerance is 1e-9."""
    assert actual.schema.names == expected.schema.names
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"
