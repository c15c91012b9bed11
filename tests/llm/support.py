"""Builders for synthetic test documents, with text generated from random syllables."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_FUNCTION_WORDS = "a an of to in the and it is".split()


def words(count: int, seed: object = 0) -> list[str]:
    rng = random.Random(str(seed))
    syllable_groups = (
        rng.choices(_SYLLABLES, k=rng.randint(2, 4)) for _ in range(count)
    )
    return [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else "".join(syllables)
        for syllables in syllable_groups
    ]


def prose(count: int, seed: object = 0) -> str:
    """Generate ``count`` words of text, with twelve words per sentence and three sentences per line."""
    tokens = words(count, seed)
    sentences = [
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    id_col: str = "doc_id",
) -> DataFrame:
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def pages(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None, str | None]]
) -> DataFrame:
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with shared helpers' temp columns or ``extra_names``, plus one that needs quoting."""
    common_names = ("row", "row_key", "count", "timestamp", "_slice", "odd.name`")
    return df.select(
        "*",
        *(F.lit(f"my {name}").alias(name) for name in (*common_names, *extra_names)),
    )


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def held_out_recalls(
    scores: DataFrame, folder: str, label_col: str
) -> tuple[float, float]:
    """Return the recall for labels 0 and 1 on the held-out documents."""
    held_out = (
        scores.toPandas()
        .merge(pq.read_table(f"{folder}/labels.parquet").to_pandas())
        .query("held_out")
    )
    return tuple(
        (held_out["predicted"] == held_out[label_col])
        .groupby(held_out[label_col])
        .mean()
    )
