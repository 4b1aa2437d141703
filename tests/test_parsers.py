"""Tests for the landing file readers and parsers. All inputs, including the malformed ones, are synthetic."""

import os
from datetime import datetime
from urllib.parse import quote

import pytest
from pytest import approx

from tests import samples
from tests.compare import assert_same_rows, max_partition_rows, to_sorted_tuples
from warmtrace.queries import landed as queries
from warmtrace.session import default_settings
from warmtrace.sources import folders, gas, grid, landed, yearly
from warmtrace.sources.filesystem import SharedPath
from warmtrace.sources.schemas import INPUT_SCHEMAS
from warmtrace.sources.storage import MissingTableError

GAS_TEXT = """# header

2000 1 2000.042 10.5 0.1
  2000 \t 2 2000.125 11.0\r
2000 3 2000.208
2000 x 2000.292 12.0
2000 5 2000.375 n/a
2000 6 ignored -99.99
2000 13 0 1.0
2e3 7 0 1.0
2000 8 0 NaN"""

GRID_TEXT = """Sample table in hundredths
Year Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec J-D
2000 10 -20 **** 40 999 -999 998 1.5 * 0 *** 120 33
2001 1 2 3 4 5 6 7 8 9 10 11 12
1799 1 2 3 4 5 6 7 8 9 10 11 12 6
"""

YEARLY_TEXT = """country,year,co2,consumption_co2_emissions,land_use_change_co2,note
Atlantis,2000,1.0,9.0,0.1,lost world
World,2000,25.0,9.0,4.0
World,2001,,9.0,4.5

Rest of world,2000,7.0,9.0,0.7
"Rest of world, other", 2002 ,8.0
"""


@pytest.fixture(scope="module")
def files(table):
    """Return a factory that builds a DataFrame of successive fetches of one source."""
    schema = "file_id bigint, study_id bigint, gas string, fetched_at timestamp_ntz, body string"
    return lambda *bodies: table(
        schema,
        [(i, 1, "co2", datetime(2024, 1, 1), body) for i, body in enumerate(bodies)],
    )


@pytest.fixture
def large_files(spark):
    """Treat files over 500 bytes as large and read them in 2,000-byte splits."""
    with default_settings(
        spark,
        {
            folders.WHOLE_FILE_SETTING: "500",
            "spark.sql.files.maxPartitionBytes": "2000",
        },
    ):
        yield


def write_landing_file(root, body, mtime=0, **labels):
    """Write a file to the partition directory for ``labels``, with ``mtime`` in seconds since the Unix epoch."""
    escaped = (
        "".join(quote(c, "") if c.isascii() else c for c in str(value))
        for value in labels.values()
    )
    path = root.joinpath(
        *(f"{column}={value}" for column, value in zip(labels, escaped)), "download.txt"
    )
    path.parent.mkdir(parents=True)
    path.write_bytes(body.encode())
    os.utime(path, (mtime, mtime))


def write_landing_samples(root, *table_names):
    for name in table_names:
        partition_cols = [
            column
            for column in INPUT_SCHEMAS[name].names
            if column not in ("body", "fetched_at")
        ]
        for fetch in samples.odd_tables()[name]:
            if fetch["body"] is not None:
                write_landing_file(
                    root / name,
                    fetch["body"],
                    fetch["fetched_at"].timestamp(),
                    **{key: fetch[key] for key in partition_cols},
                )


def test_gas_lines_are_parsed_or_skipped_with_reason(files):
    parsed = to_sorted_tuples(
        gas.parse(files(GAS_TEXT, "", None)), "line_no", "year", "month", "value"
    )
    assert parsed == [
        (3, 2000, 1, 10.5),
        (4, 2000, 2, 11.0),
        (8, 2000, 6, -99.99),
        (11, 2000, 8, None),
    ]
    skipped = to_sorted_tuples(
        gas.parse_lines(files(GAS_TEXT)).dropna(subset="reason"), "line_no", "reason"
    )
    assert skipped == [
        (5, "too_short"),
        (6, "bad_month"),
        (7, "bad_value"),
        (9, "bad_month"),
        (10, "bad_year"),
    ]


def test_latest_gas_file_supersedes_older_files_even_if_unparseable(files):
    assert gas.monthly_gases(files(GAS_TEXT, None)).count() == 4
    assert gas.monthly_gases(files(GAS_TEXT, "<html>gone</html>")).count() == 0


def test_invalid_grid_cell_does_not_affect_other_cells(files):
    cells = dict(
        to_sorted_tuples(grid.parse(files(GRID_TEXT)), "month", "temp_anomaly_c")
    )
    assert cells == approx({1: 0.1, 2: -0.2, 4: 0.4, 7: 9.98, 10: 0.0, 12: 1.2})
    skipped = to_sorted_tuples(
        grid.judge_lines(files(GRID_TEXT)).dropna(subset="reason"), "line_no", "reason"
    )
    assert skipped == [(1, "too_short"), (4, "too_short"), (5, "bad_year")]


def test_region_uses_fallback_only_when_primary_fails(table):
    fetches = [
        (1, "a", 0, "old"),
        (1, "a", 1, "newer"),
        (1, "b", 0, None),
        (1, "b", 1, ""),
        (1, "c", 0, None),
    ]
    fetches.append((2, "a", 0, None))
    rows = [(i, datetime(2024, 1, i + 1), *fetch) for i, fetch in enumerate(fetches)]
    schema = "file_id bigint, fetched_at timestamp_ntz, study_id bigint, region string, mirror int, body string"
    assert to_sorted_tuples(grid.report_file_selection(table(schema, rows))) == [
        (1, "a", 0, 0, "primary", 0, False),
        (1, "b", 3, 1, "fallback", 1, False),
        (1, "c", None, None, "skipped", 1, False),
        (2, "a", None, None, "skipped", 1, True),
    ]


def test_yearly_indicators_keep_first_world_record_per_year(files):
    indicators = to_sorted_tuples(
        yearly.yearly_indicators(files(YEARLY_TEXT)).drop("study_id")
    )
    assert indicators == [(2000, 25.0, 4.0), (2001, None, 4.5), (2002, 8.0, None)]


def test_yearly_indicators_use_all_records_without_entity_column(files):
    assert to_sorted_tuples(
        yearly.yearly_indicators(files("Fiscal Year,co2\r\n1999,3\r\n"))
    ) == [(1, 1999, 3.0, None)]


def test_column_resolution_handles_schema_drift(files):
    expected = {
        "Country,entity,YEAR,year,co2": ("entity", "year", "co2", None),
        'COUNTRY,"Year, CE",Coal CO2 emissions,CO2 Emissions': (
            None,
            "Year, CE",
            "CO2 Emissions",
            None,
        ),
        "land_use_co2_emissions,coal_co2_emissions": (
            None,
            None,
            "coal_co2_emissions",
            "land_use_co2_emissions",
        ),
        "year,CO₂ emissions,Land Change": (None, "year", None, "Land Change"),
        "yearly_co2_emissions,land use co2 emissions": (
            None,
            "yearly_co2_emissions",
            "land use co2 emissions",
            None,
        ),
    }
    assert [
        row[2:]
        for row in to_sorted_tuples(yearly.report_resolved_columns(files(*expected)))
    ] == list(expected.values())


def test_column_types_are_inferred_from_all_records(files):
    types_df = yearly.infer_column_types(
        files("a,b,c,d\n1,1,1,N/A\n\n-20,2.5e1,x\n", "only,header")
    )
    assert to_sorted_tuples(types_df) == [
        (0, 1, "a", "integer", 2, 0, -20.0, 1.0),
        (0, 2, "b", "double", 2, 0, 1.0, 25.0),
        (0, 3, "c", "string", 2, 0, None, None),
        (0, 4, "d", "empty", 0, 2, None, None),
        (1, 1, "only", "empty", 0, 0, None, None),
        (1, 2, "header", "empty", 0, 0, None, None),
    ]


@pytest.mark.parametrize(
    ("name", "query"),
    [
        ("gas_files", queries.parse_gas_files),
        ("grid_files", queries.parse_grid_files),
        ("yearly_files", queries.yearly_indicators),
    ],
)
def test_landing_directory_matches_table_input(spark, odd_dir, tmp_path, name, query):
    write_landing_samples(tmp_path, name)
    assert_same_rows(query(spark, str(tmp_path)), query(spark, odd_dir))


@pytest.mark.usefixtures("large_files")
@pytest.mark.parametrize(
    "query",
    [queries.collect_sources, queries.skipped_source_lines, queries.source_changes],
)
def test_files_read_in_splits_match_table_input(spark, odd_dir, tmp_path, query):
    write_landing_samples(tmp_path, "gas_files", "grid_files", "yearly_files")
    samples.write_input(
        samples.odd_tables()["solar_months"],
        "solar_months",
        tmp_path / "solar_months.parquet",
    )
    for name in ("gas_files", "grid_files"):
        assert (
            folders.FIRST_LINE in landed.read_landed(spark, str(tmp_path), name).columns
        )
    assert_same_rows(query(spark, str(tmp_path)), query(spark, odd_dir))


def test_large_gas_file_is_parsed_in_parallel_and_preserves_line_numbers(
    spark, tmp_path
):
    def make_line(line_no):
        record = f"2000 1 {'é' * (line_no % 50)} {line_no}"
        return {0: "", 1: "# a lone \r ends no line"}.get(line_no % 10, record) + (
            "\r\n" if line_no % 3 else "\n"
        )

    body = (
        "\ufeff2000 2 first 1\n"
        + "".join(map(make_line, range(2, 160_000)))
        + "2000 3 last 160000"
    )
    assert len(body.encode()) > folders.DEFAULT_WHOLE_FILE_BYTES
    write_landing_file(tmp_path / "gas_files", body, study_id=1, gas="co2")
    parsed_df = queries.parse_gas_files(spark, str(tmp_path))
    actual = parsed_df.toArrow().sort_by("line_no").to_pydict()
    assert (
        actual["line_no"]
        == actual["value"]
        == [1, *(n for n in range(160_000) if n % 10 > 1), 160_000]
    )
    assert max_partition_rows(parsed_df) < 0.6 * len(actual["value"])


@pytest.mark.usefixtures("large_files", "large_groups")
def test_duplicate_months_keep_first_valid_value_across_splits(spark, tmp_path):
    def make_grid_text(n_lines):
        return "".join(
            f"2000 {n if n > 700 else '*'} {n if n > 70 else 999} {n}{' *' * 10}\n"
            for n in range(n_lines)
        )

    write_landing_file(
        tmp_path / "grid_files",
        make_grid_text(900),
        200,
        study_id=1,
        region="Global",
        file_id=1,
    )
    write_landing_file(
        tmp_path / "grid_files",
        make_grid_text(80),
        100,
        study_id=1,
        region="Global",
        file_id=2,
    )
    write_landing_file(
        tmp_path / "grid_files",
        make_grid_text(2),
        100,
        study_id=1,
        region="NH",
        file_id=3,
    )
    selected_df = grid.select_preferred_files(
        landed.read_landed(spark, str(tmp_path), "grid_files")
    )
    assert max_partition_rows(selected_df) < 100
    assert to_sorted_tuples(
        grid.extract_temperatures(selected_df), "file_id", "month", "temp_anomaly_c"
    ) == [
        (1, 1, approx(7.01)),
        (1, 2, approx(0.71)),
        (1, 3, 0),
        (3, 3, 0),
    ]


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_empty_files_keep_mtime_and_partition_values(
    spark, tmp_path, monkeypatch, scheme
):
    region = "Côte + A/B = 50%"
    input_dir = str(tmp_path / "all data")
    for study_id, mtime in enumerate([300, 100]):
        write_landing_file(
            tmp_path / "all data" / "grid_files",
            "",
            mtime,
            study_id=study_id,
            region=region,
            file_id=study_id,
        )
        write_landing_file(
            tmp_path / "all data" / "grid_files",
            GRID_TEXT,
            200,
            study_id=study_id,
            region=region,
            file_id=study_id + 10,
        )
    if scheme == "file":
        for cls, method in [
            (SharedPath, "modified_at"),
            (type(spark.range(0)), "inputFiles"),
        ]:
            monkeypatch.setattr(cls, method, None)
    else:
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.landed.link./mount", tmp_path.as_uri()
        )
        input_dir = "viewfs://landed/mount/all data"
    selection_df = queries.choose_grid_files(spark, input_dir)
    assert to_sorted_tuples(selection_df, "study_id", "region", "file_id") == [
        (0, region, 0),
        (1, region, 11),
    ]


def test_empty_file_counts_as_successful_fetch(spark, tmp_path):
    region = "A/B = 50%"
    for mirror, body in enumerate(["", GRID_TEXT]):
        partition_dir = (
            tmp_path
            / "grid_files"
            / "study_id=1"
            / f"region={quote(region, ' ')}"
            / f"mirror={mirror}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "table.txt").write_text(body)
    files_df = landed.read_landed(spark, str(tmp_path), "grid_files")
    assert to_sorted_tuples(files_df, "mirror", "body") == [(0, ""), (1, GRID_TEXT)]
    assert to_sorted_tuples(
        grid.report_file_selection(files_df), "study_id", "status"
    ) == [(1, "primary")]
    assert grid.regional_temperatures(files_df).isEmpty()


def test_each_source_is_read_from_its_first_existing_location(spark, tmp_path):
    (tmp_path / "old.txt").write_text(GRID_TEXT)
    existing_path = str(tmp_path / "old.txt")
    missing_path = str(tmp_path / "gone.txt")

    def read_grid(session, path):
        return grid.parse(session.read.text(path, wholetext=True).toDF("body"))

    df, skipped = landed.read_with_fallback(
        spark,
        {"Global": [missing_path, existing_path], "NH": [missing_path]},
        read_grid,
        "region",
    )
    assert (to_sorted_tuples(df.groupBy("region").count()), skipped) == (
        [("Global", 6)],
        ["NH"],
    )
    with pytest.raises(MissingTableError):
        landed.read_with_fallback(spark, {"NH": [missing_path]}, read_grid, "region")
