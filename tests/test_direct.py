"""Tests for listing and reading files on executors. All file contents, including corrupt ones, are synthetic."""

import gzip
from codecs import BOM_UTF8

import pytest

from tests.compare import to_sorted_tuples
from tests.test_fetch_log import LOG_SCHEMA, NOON
from warmtrace.session import default_settings
from warmtrace.sources import direct, fetch_log, folders
from warmtrace.sources.landed import get_logged_folder

FILE_CONTENTS = {
    "a/b/small.txt": BOM_UTF8 + b"1\r\n",
    "a/only mark.txt": BOM_UTF8,
    "a/empty.txt": b"",
    "long line.txt": BOM_UTF8 + b"x" * 70 + b"\r\r\n\nlast\r",
    "_c=1/lines.txt": b"123456789012345\n" * 3 + b"\xff\xc3\xa9\r\n\n\n",
    "_hidden/one.txt": b"1",
    "a/.two.txt": b"2",
}


@pytest.fixture
def landing(spark, table, tmp_path):
    def make_folder(contents_by_path):
        folder = get_logged_folder(spark, str(tmp_path), "grid_files")
        for path, content in contents_by_path.items():
            (tmp_path / "grid_files" / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "grid_files" / path).write_bytes(content)
        table(
            LOG_SCHEMA,
            [
                (n, 1, "NH", 0, NOON, path, None)
                for n, path in enumerate(contents_by_path)
            ],
        ).write.parquet(folder.log_path)
        return folder

    return make_folder


def test_read_does_not_list_files_on_driver(landing, monkeypatch):
    for name in ("listed_files", "read_texts"):
        monkeypatch.setattr(
            fetch_log, name, lambda *_: pytest.fail("the session listed the folder")
        )
    folder = landing(
        {path: content for path, content in FILE_CONTENTS.items() if len(content) < 10}
    )
    assert to_sorted_tuples(folder.read(), "file_id", "body") == list(
        enumerate(["1\r\n", "", "", None, None])
    )


def test_read_decompresses_gzip_files(landing):
    folder = landing({"a.txt.gz": gzip.compress(b"packed"), "b.txt": b"plain"})
    assert to_sorted_tuples(folder.read(), "body") == [("packed",), ("plain",)]


def test_direct_read_of_file_splits_matches_spark_line_reader(
    spark, landing, monkeypatch
):
    def read_lines():
        with default_settings(
            spark,
            {
                folders.WHOLE_FILE_SETTING: "10",
                "spark.sql.files.maxPartitionBytes": "16",
            },
        ):
            return to_sorted_tuples(
                folder.read(divisible=True).selectExpr(
                    "file_id", folders.FIRST_LINE, "hex(body)"
                )
            )

    folder = landing(FILE_CONTENTS)
    direct_lines = read_lines()
    monkeypatch.setattr(direct, "can_open", lambda *_: False)
    assert direct_lines == read_lines() and len(direct_lines) == 14
