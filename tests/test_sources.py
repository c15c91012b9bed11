"""Test readers and writers on synthetic files, some of them deliberately corrupted."""

import datetime as dt
import gzip
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from launchlens.jobs import ingest
from launchlens.sources import csv_files, files, schemas
from launchlens.sources.dumps import PAGE_DUMPS, REVIEW_DUMPS
from launchlens.sources.parquet import UnreadableInput, read_review_files
from launchlens.sources.upsert_table import UpsertTable, replace_by_key
from tests.support import assert_same_rows, make_df, review

PHOTO = {"small_image_url": "s", "medium_image_url": None, "large_image_url": "l"}


def to_json_lines(*rows) -> str:
    return "".join(
        f"{row if isinstance(row, str) else json.dumps(row)}\n" for row in rows
    )


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "raw").mkdir()
    return tmp_path / "raw", str(tmp_path / "out")


def test_plain_and_gzipped_dumps_are_ingested_once(spark, folders):
    raw_dir, out_dir = folders
    soap = review("007", images=[PHOTO], text='a "b"\n😍')
    wax = review("wax")
    (raw_dir / "Soap.jsonl").write_text(to_json_lines(soap, "", "{cut", soap))
    (raw_dir / "Soap.jsonl.gz").write_bytes(gzip.compress(to_json_lines(soap).encode()))
    (raw_dir / "Wax.jsonl.gz").write_bytes(
        gzip.compress(to_json_lines(wax).replace("\n", "\r\n").encode())
    )
    (raw_dir / "Unfinished.jsonl.tmp").write_text(to_json_lines(soap))

    assert ingest.ingest_dumps(spark, str(raw_dir), out_dir, REVIEW_DUMPS) == [
        "Soap.jsonl",
        "Wax.jsonl",
    ]
    reviews_df, rejected_df = (
        read(spark, out_dir, REVIEW_DUMPS)
        for read in (ingest.raw_table, ingest.rejected_lines)
    )
    assert_same_rows(
        reviews_df.select(*schemas.REVIEWS.names), make_df(spark, [soap, soap, wax])
    )
    assert sorted(rejected_df.collect()) == [("Soap.jsonl", ""), ("Soap.jsonl", "{cut")]


def test_interrupted_ingest_resumes_without_reprocessing_or_duplicates(
    spark, folders, monkeypatch
):
    raw_dir, out_dir = folders
    (raw_dir / "First.jsonl").write_text(to_json_lines(review("first")))
    ingest.ingest_dumps(spark, str(raw_dir), out_dir, REVIEW_DUMPS)
    (raw_dir / "Second.jsonl").write_text(to_json_lines(review("second"), "broken"))

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "touch", raise_interrupted)
        ingest.ingest_dumps(spark, str(raw_dir), out_dir, REVIEW_DUMPS)

    assert ingest.ingest_dumps(spark, str(raw_dir), out_dir, REVIEW_DUMPS) == [
        "Second.jsonl"
    ]
    assert ingest.ingest_dumps(spark, str(raw_dir), out_dir, REVIEW_DUMPS) == []
    reviews = ingest.raw_table(spark, out_dir, REVIEW_DUMPS).collect()
    assert sorted(row.parent_asin for row in reviews) == ["first", "second"]
    assert ingest.rejected_lines(spark, out_dir, REVIEW_DUMPS).count() == 1


@pytest.mark.parametrize("name", ["_B.jsonl", ".B.jsonl"])
def test_hidden_dump_file_raises_and_is_not_marked_ingested(spark, folders, name):
    raw_dir, out_dir = folders
    (raw_dir / name).write_text(to_json_lines(review("hidden")))
    for _ in range(2):
        with pytest.raises(UnreadableInput, match=name):
            ingest.ingest_dumps(spark, str(raw_dir), out_dir, REVIEW_DUMPS)


def test_export_accounts_for_every_line_of_paired_dumps_and_skips_unpaired(
    spark, folders
):
    raw_dir, out_dir = folders
    lines_by_category = {"A": [review("a"), "", "{cut"], "B": ["[]"], "Empty": []}
    for category, lines in lines_by_category.items():
        (raw_dir / f"{category}.jsonl").write_text(to_json_lines(*lines))
        (raw_dir / f"meta_{category}.jsonl").write_text(
            to_json_lines({"parent_asin": "a", "details": {"Brand": 5}})
        )
    (raw_dir / "Lonely.jsonl").write_text(to_json_lines(review("lonely")))
    ingest.export_categories(spark, str(raw_dir), out_dir)
    valid_df, rejected_df = (
        read(spark, out_dir, REVIEW_DUMPS)
        for read in (ingest.raw_table, ingest.rejected_lines)
    )
    line_counts_df = (
        valid_df.select("file_name")
        .union(rejected_df.select("file_name"))
        .groupBy("file_name")
        .count()
    )
    assert dict(line_counts_df.collect()) == {"A.jsonl": 3, "B.jsonl": 1}
    assert (
        ingest.raw_table(spark, out_dir, PAGE_DUMPS)
        .select("brand", "details")
        .collect()
        == [(None, {"Brand": "5"})] * 3
    )


def test_page_ingest_preserves_nested_fields_and_nulls_mistyped_values(spark, folders):
    raw_dir, out_dir = folders
    line = """{"parent_asin": "a", "store": "x", "store": "y", "price": "from 8.49", "features": ["soft", 3, null],
        "videos": [{"title": "how to", "url": 5}, "clip"],
        "details": {"Brand": "A", "brand": "b", "Rank": {"Hair": 2}}}"""
    (raw_dir / "meta_Soap.jsonl").write_text(to_json_lines(line.replace("\n", "")))
    ingest.ingest_dumps(spark, str(raw_dir), out_dir, PAGE_DUMPS)
    [page] = ingest.raw_table(spark, out_dir, PAGE_DUMPS).collect()
    assert (page.category, page.store, page.price, page.features) == (
        "Soap",
        "y",
        None,
        ["soft", None, None],
    )
    assert page.videos == [("how to", None), None]
    assert page.details == {"Brand": "A", "brand": "b", "Rank": '{"Hair":2}'}


@pytest.mark.parametrize("table", ["reviews", "product_meta"])
def test_csv_round_trip_is_lossless(spark, odd_folder, tmp_path, table):
    df = spark.read.parquet(f"{odd_folder}/{table}.parquet")
    csv_files.write_csv(df, str(tmp_path), "csv")
    assert_same_rows(csv_files.read_csv(spark, str(tmp_path), "csv", df.schema), df)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [None, "", " ", '"', '""', "\\", '\\"', ",", "\r", "\n", "a\r\nb", " x "]
    texts += ["#", "N/A", "null", "\x00", "x" * 50_000]
    df = make_df(
        spark, [review("0012", title=text, text=text, images=[PHOTO]) for text in texts]
    )
    csv_files.write_csv(df, str(tmp_path), "csv")
    assert_same_rows(csv_files.read_csv(spark, str(tmp_path), "csv", df.schema), df)


def test_files_with_schema_drift_are_read_as_one_table(spark, tmp_path):
    timestamp = dt.datetime(2020, 5, 5, 14, 8, 48, 923_000)
    file_specs = {
        "narrow": ("s", {"timestamp": pa.array([1588687728], pa.int32())}),
        "nanos": ("ns", {"timestamp": [1588687728923000001], "user_id": ["u"]}),
        "typed": ("us", {"timestamp": pa.array([timestamp], pa.timestamp("us"))}),
    }
    for name, (_, columns) in file_specs.items():
        pq.write_table(pa.table({"parent_asin": [name], **columns}), tmp_path / name)
    merged_df = read_review_files(
        spark, {str(tmp_path / name): unit for name, (unit, _) in file_specs.items()}
    )
    assert sorted(merged_df.collect()) == [
        ("nanos", 1588687728923, "u"),
        ("narrow", 1588687728000, None),
        ("typed", 1588687728923, None),
    ]


def test_unreadable_input_error_includes_file_name(spark, tmp_path):
    (tmp_path / "damaged").write_text("this is not Parquet")
    pq.write_table(pa.table({"parent_asin": ["a"]}), tmp_path / "timeless")
    for name in ("absent", "damaged", "timeless"):
        with pytest.raises(UnreadableInput, match=name):
            read_review_files(spark, {str(tmp_path / name): "ms"})


def test_list_names_preserves_special_characters(spark, tmp_path):
    assert (
        files.list_names(spark, str(tmp_path))
        == files.list_names(spark, str(tmp_path / "absent"))
        == []
    )
    names = [" a, b ", "50%20 #1?", "Hair & Nails.jsonl", "line\nbreak"]
    for name in names:
        (tmp_path / name).touch()
    assert files.list_names(spark, str(tmp_path)) == names


def test_upsert_table_ignores_replays_and_incomplete_writes(spark, tmp_path):
    schema = "key string, n int"
    table = UpsertTable(
        spark, str(tmp_path), schema, replace_by_key("key"), max_change_folders=2
    )

    def commit(version: int, **rows: int) -> None:
        table.commit(version, lambda: spark.createDataFrame(list(rows.items()), schema))

    assert table.read().collect() == []
    commit(0, a=1, b=1)
    commit(1, b=2)
    commit(1, b=99)
    commit(2, a=99)
    (tmp_path / "00000002-changes" / "_SUCCESS").unlink()
    assert dict(table.read().collect()) == {"a": 1, "b": 2}
    commit(2, a=3, c=3)
    assert sorted(table.read().collect()) == [("a", 3), ("b", 2), ("c", 3)]
    assert table.superseded() == [f"{tmp_path}/00000000-changes"]


def test_small_batches_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "id long, n long",
        replace_by_key("id"),
        max_change_folders=3,
    )
    table.replace(0, lambda: spark.range(100_000).selectExpr("id", "0L AS n"))
    for version in range(1, 10):
        table.commit(
            version,
            lambda: spark.range(version, version + 2, 1, 1).selectExpr(
                "id", f"{version}L AS n"
            ),
        )
    assert [path.name for path in tmp_path.glob("*snapshot")] == ["00000000-snapshot"]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 3
    assert dict(table.read().filter("n > 0").collect()) == {
        **{version: version for version in range(1, 10)},
        10: 9,
    }
    assert table.read().count() == 100_000
