"""Tests for landing folders with a fetch log. All file contents, including corrupt ones, are synthetic."""

from datetime import datetime

import pytest
from pytest import approx

from tests.compare import assert_same_rows, run_duckdb_query, to_sorted_tuples
from warmtrace import cli
from warmtrace.plans import collection
from warmtrace.queries import landed as queries
from warmtrace.queries.landed_sql import MERGED_PANEL_SQL
from warmtrace.session import default_settings
from warmtrace.sources import folders, grid
from warmtrace.sources.landed import get_logged_folder, read_landed
from warmtrace.sources.schemas import INPUT_SCHEMAS
from warmtrace.sources.storage import MissingTableError, read_table

NOON = datetime(2024, 1, 1, 12)
LOG_SCHEMA = "file_id long, study_id long, region string, mirror int, fetched_at timestamp_ntz, path string, n_bytes long"
GRID_YEAR_LINE = "2000 25" + " *" * 12


@pytest.fixture
def landing(table, tmp_path):
    """Return a factory that builds a data directory from {path: text} and (region, mirror, path, size) fetches."""

    def make_data_dir(contents_by_path, fetches, drop_columns=()):
        folder = tmp_path / "all data + 5%"
        for path, content in contents_by_path.items():
            (folder / "grid_files" / path).parent.mkdir(parents=True, exist_ok=True)
            (folder / "grid_files" / path).write_text(content)
        rows = [
            (n, 1, region, mirror, NOON, *file_info)
            for n, (region, mirror, *file_info) in enumerate(fetches)
        ]
        table(LOG_SCHEMA, rows + rows[:1]).drop(*drop_columns).write.parquet(
            str(folder / "grid_files_log.parquet")
        )
        return str(folder)

    return make_data_dir


def test_region_falls_back_to_mirror_unless_primary_file_is_intact(
    spark, landing, output, n_scratch_tables
):
    fallback_path = "a=b/Côte + 50%.txt"
    primary_files = {
        "cut": ("cut.txt", 31),
        "empty": ("x/y/empty.txt", 0),
        "failed": (None, None),
        "lost": ("gone", 31),
    }
    data_dir = landing(
        {
            "cut.txt": GRID_YEAR_LINE[:9],
            "x/y/empty.txt": "",
            fallback_path: GRID_YEAR_LINE,
            "landing.txt": GRID_YEAR_LINE,
        },
        [(region, 0, *file_info) for region, file_info in primary_files.items()]
        + [(region, 1, fallback_path, None) for region in primary_files],
    )
    files_df = read_landed(spark, data_dir, "grid_files")
    assert n_scratch_tables() == 1
    assert to_sorted_tuples(
        grid.report_file_selection(files_df), "region", "file_id", "status", "n_failed"
    ) == [
        ("cut", 4, "fallback", 1),
        ("empty", 1, "primary", 0),
        ("failed", 6, "fallback", 1),
        ("lost", 7, "fallback", 1),
    ]
    assert to_sorted_tuples(files_df, "file_id", "body") == list(
        enumerate([None, "", None, None, *[GRID_YEAR_LINE] * 4])
    )

    assert cli.main(["audit", data_dir, output.root], spark) == 0
    audit_df = read_table(spark, output.path(collection.AUDIT_TABLE))
    assert to_sorted_tuples(audit_df, "file_id", "path", "stored_bytes", "status") == [
        (None, "landing.txt", 31, "unlisted"),
        (0, "cut.txt", 9, "wrong_size"),
        (1, "x/y/empty.txt", 0, "stored"),
        (2, None, None, "failed"),
        (3, "gone", None, "missing"),
        *((n, fallback_path, 31, "stored") for n in range(4, 8)),
    ]


@pytest.mark.usefixtures("large_groups")
def test_large_file_shared_by_two_fetches_preserves_line_order_across_splits(
    spark, landing
):
    text = "".join(
        f"2000 {n if n > 700 else '*'} {n}{' *' * 11}\r\n" for n in range(900)
    )
    data_dir = landing(
        {"long.txt": text},
        [("NH", 0, "long.txt", None), ("SH", 0, "long.txt", None)],
        drop_columns=["n_bytes"],
    )
    with default_settings(
        spark,
        {
            folders.WHOLE_FILE_SETTING: "500",
            "spark.sql.files.maxPartitionBytes": "8000",
        },
    ):
        files_df = read_landed(spark, data_dir, "grid_files")
    assert to_sorted_tuples(files_df, "file_id", folders.FIRST_LINE) == [
        (n, line) for n in range(2) for line in range(1, 901)
    ]
    assert to_sorted_tuples(
        grid.extract_temperatures(files_df), "region", "month", "temp_anomaly_c"
    ) == [
        (region, *cell)
        for region in ("NH", "SH")
        for cell in [(1, approx(7.01)), (2, 0)]
    ]
    with pytest.raises(ValueError, match="whole"):
        get_logged_folder(spark, f"{data_dir}/copy", "grid_files").write(files_df)


@pytest.mark.parametrize("bodies", [[], [None], [None, "", "é\r\n\n", "no line end"]])
def test_write_read_round_trip_preserves_bytes(spark, table, tmp_path, bodies):
    files_df = table(
        INPUT_SCHEMAS["grid_files"],
        [(n, -3, "A/B " * 200, 0, NOON, body) for n, body in enumerate(bodies)],
    )
    folder = get_logged_folder(spark, str(tmp_path), "grid_files")
    folder.write(files_df)
    written_bytes = {
        path.name: path.read_bytes() for path in tmp_path.glob("grid_files/-3/*")
    }
    assert written_bytes == {
        f"{n}.txt": body.encode() for n, body in enumerate(bodies) if body is not None
    }
    assert to_sorted_tuples(folder.read()) == to_sorted_tuples(files_df)
    with pytest.raises(FileExistsError):
        folder.write(files_df)


def test_unpack_produces_same_panel_and_refuses_to_overwrite(spark, odd_dir, tmp_path):
    assert [cli.main(["unpack", odd_dir, str(tmp_path)], spark) for _ in range(2)] == [
        0,
        1,
    ]
    assert_same_rows(
        queries.collect_sources(spark, str(tmp_path)),
        run_duckdb_query(MERGED_PANEL_SQL, odd_dir),
    )


def test_read_fails_without_folder_and_audit_fails_without_log(
    spark, landing, odd_dir, output
):
    with pytest.raises(MissingTableError, match="no files have landed"):
        read_landed(spark, landing({}, [("NH", 0, "nh.txt", 31)]), "grid_files")
    assert cli.main(["audit", odd_dir, output.root], spark) == 1
