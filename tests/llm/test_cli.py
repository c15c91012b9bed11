"""End-to-end CLI tests for the corpus jobs, using a synthetic website."""

import os

import pyarrow.parquet as pq

from launchlens.llm.cli import main
from launchlens.llm.packing import DEFAULT_TOKENIZER
from tests.llm.support import pages, prose


def test_archives_pages_and_packs_training_sequences(spark, tmp_path):
    def run(command: str, source: str, *options: str) -> int:
        return main(
            [
                command,
                f"--source={tmp_path / source}",
                f"--out={tmp_path / command}",
                *options,
            ]
        )

    page_rows = [
        (n, f"http://a.example/{n}", f"<p>Menu</p><p>{prose(30 * n, n)}</p>")
        for n in range(1, 9)
    ]
    pages(spark, page_rows).write.parquet(str(tmp_path / "pages"))
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    assert (
        run("archive", "pages")
        == run("unarchive", "archive")
        == run("extract", "pages")
        == 0
    )
    assert (
        run("filter-quality", "extract")
        == run("pack", "filter-quality", f"--tokenizer={tokenizer_path}")
        == 0
    )
    assert [
        len(pq.read_table(tmp_path / name))
        for name in ("unarchive", "extract", "filter-quality")
    ] == [8, 8, 7]
    assert set(map(len, pq.read_table(tmp_path / "pack")["ids"].to_pylist())) == {4096}


def test_missing_input_fails_and_logs_its_name(spark, tmp_path, caplog):
    assert (
        main(["redact", f"--source={tmp_path}/absent", f"--out={tmp_path}/out"]) == 1
        and "absent" in caplog.text
    )
