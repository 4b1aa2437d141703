"""Small sample input tables with realistic data quality issues.

All values are synthetic test data, including the corrupted lines and error pages.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from warmtrace.climate import (
    FEATURE_CATALOG,
    GAS_COLUMNS,
    IMPORTANCE_METHODS,
    MODELS,
    READING_MEASURES,
    TARGET,
)
from warmtrace.functions.labels import model_column
from warmtrace.sources.schemas import INPUT_SCHEMAS

# Names that differ only in case, whitespace or Unicode normalization, need quoting, or sort differently in UTF-16.
EDGE_CASE_REGIONS = (
    "Global",
    "global",
    " NH ",
    'Zone "A", north',
    "NA",
    "C\u00f4te",
    "Co\u0302te",
    "\uff21",
    "\U0001f30d",
)

START = datetime(2024, 1, 1)


def write_input(rows: list[dict], table_name: str, path: Path) -> None:
    """Write rows to a single Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name])), path
    )


def make_monthly_rows(rng: Random, first_year: int, n_months: int) -> list[dict]:
    """Generate monthly rows where temperature is a slightly nonlinear function of CO2 alone."""
    rows = []
    for step in range(n_months):
        year = first_year + step // 12
        month = step % 12 + 1
        co2 = round(340 + 0.1 * step + rng.uniform(-15, 15), 2)
        rows.append(
            {
                "date": date(year, month, 1),
                "year": year,
                "month": month,
                TARGET: round(0.03 * (co2 - 340) + 0.001 * (co2 - 340) ** 2, 2),
                "co2_ppm": co2,
                "ch4_ppb": round(rng.gauss(1700, 20), 1),
                "n2o_ppb": round(rng.gauss(305, 2), 2),
                "solar_w_m2": round(rng.gauss(1361, 0.3), 4),
                "co2_emissions_gt": 20.0 + year % 7,
                "land_use_gt": 4.0 + year % 3 / 10,
            }
        )
    return rows


def _inject_missing_values(
    rng: Random, rows: list[dict], columns: tuple[str, ...], fraction: float
) -> list[dict]:
    """Randomly replace a fraction of the values in the given columns with null or NaN."""
    return [
        row
        | {
            name: rng.choice([None, math.nan])
            for name in columns
            if rng.random() < fraction
        }
        for row in rows
    ]


def _duplicate_and_shuffle(rng: Random, rows: list[dict]) -> list[dict]:
    """Duplicate about 5% of the rows and shuffle the result."""
    with_duplicates = rows + rng.sample(rows, len(rows) // 20)
    rng.shuffle(with_duplicates)
    return with_duplicates


def _make_study(
    rng: Random,
    study_id: int,
    regions: tuple[str, ...],
    monthly_rows: list[dict],
    **overrides: object,
) -> list[dict]:
    rows = []
    for base_row in monthly_rows:
        for region in rng.sample(regions, max(1, len(regions) - rng.randrange(2))):
            regional_values = {TARGET: round(base_row[TARGET] + rng.gauss(0, 0.05), 2)}
            if base_row["ch4_ppb"] and rng.random() < 0.2:
                regional_values["ch4_ppb"] = round(
                    base_row["ch4_ppb"] + rng.gauss(0, 3), 1
                )
            rows.append(
                {"study_id": study_id, "region": region}
                | base_row
                | regional_values
                | overrides
            )
    return rows


def _make_panel(rng: Random) -> list[dict]:
    partial_ch4_rows = [
        row | {"ch4_ppb": None} if row["year"] < 1991 else row
        for row in make_monthly_rows(rng, 1989, 72)
    ]
    rows = [
        *_make_study(rng, 1, EDGE_CASE_REGIONS, make_monthly_rows(rng, 1980, 90)),
        *_make_study(
            rng,
            2,
            ("Global", "NH", "SH"),
            [row for row in partial_ch4_rows[2:] if row["year"] != 1992],
        ),
        *_make_study(
            rng, 3, ("NH", "SH"), make_monthly_rows(rng, 2001, 50), land_use_gt=None
        ),
        *_make_study(
            rng,
            5,
            ("Global",),
            make_monthly_rows(rng, 1962, 15),
            **{TARGET: 0.25, "co2_ppm": 347.0},
        ),
        *_make_study(
            rng, 6, ("Global", "NH"), make_monthly_rows(rng, 1970, 14), n2o_ppb=math.nan
        ),
    ]
    rows = _inject_missing_values(
        rng, rows, ("ch4_ppb", "n2o_ppb", "solar_w_m2", "co2_emissions_gt"), 0.05
    )
    return _duplicate_and_shuffle(
        rng, rows + _make_study(rng, 4, ("Global",), make_monthly_rows(rng, 2010, 1))
    )


def _make_revisions(rng: Random, panel: list[dict]) -> list[dict]:
    updates = [
        row | {TARGET: round(rng.random(), 2)}
        for row in rng.choices(panel[:60], k=80)
        if row["study_id"] != 3
    ]
    inserts = [
        *_make_study(rng, 2, ("Global",), make_monthly_rows(rng, 1992, 5)),
        *_make_study(rng, 7, ("Global",), make_monthly_rows(rng, 2020, 8)),
    ]
    rows = _inject_missing_values(
        rng, updates + inserts, (TARGET, "co2_ppm", "ch4_ppb", "solar_w_m2"), 0.1
    )
    # This revision leaves study 4 with no complete rows.
    rows += [row | {"solar_w_m2": None} for row in panel if row["study_id"] == 4]
    timestamped_rows = [
        row | {"revised_at": START + timedelta(days=rng.randrange(3))} for row in rows
    ]
    return _duplicate_and_shuffle(
        rng,
        [
            row | {"revision_id": revision_id}
            for revision_id, row in enumerate(timestamped_rows)
        ],
    )


def _make_single_series(rng: Random) -> list[dict]:
    rows = [
        row
        | {
            "series_id": series_id,
            "aerosol_aod": round(rng.uniform(0.05, 0.2), 3),
            "volcanic_flag": step // 20 % 2,
        }
        for series_id, n_months in {1: 150, 2: 120, 3: 90, 4: 1}.items()
        for step, row in enumerate(make_monthly_rows(rng, 1960 + series_id, n_months))
        if step % 17 != 16
    ]
    return _inject_missing_values(
        rng,
        rows,
        (TARGET, "co2_ppm", "ch4_ppb", "aerosol_aod", "co2_emissions_gt"),
        0.03,
    )


def _make_readings(rng: Random) -> list[dict]:
    rows = []
    for station_id, n_readings in {1: 1500, 2: 80, 3: 1, 4: 30}.items():
        for _ in range(n_readings):
            measured_at = START + timedelta(
                hours=11 * rng.randrange(1200), microseconds=rng.choice([0, 1, 999_999])
            )
            row = make_monthly_rows(rng, 2024, 1)[0] | {
                "station_id": station_id,
                "measured_at": measured_at,
            }
            row["received_at"] = measured_at + timedelta(days=rng.choice([0, 0, 1, 40]))
            row["aerosol_aod"] = rng.choice([0.05, 0.05, round(rng.random(), 3)])
            if date(2024, 3, 1) <= measured_at.date() < date(2024, 11, 1):
                row["ch4_ppb"] = None
            rows.append(
                row | {"co2_ppm": 400.0, "n2o_ppb": None, "aerosol_aod": None}
                if station_id == 4
                else row
            )
    rows = _inject_missing_values(rng, rows, READING_MEASURES, 0.1)
    return _duplicate_and_shuffle(
        rng, [row | {"reading_id": reading_id} for reading_id, row in enumerate(rows)]
    )


def _make_predictions(rng: Random, panel: list[dict]) -> list[dict]:
    columns = tuple(map(model_column, MODELS))
    rows = []
    for row in panel:
        errors = {
            name: rng.gauss(0, 0.1) * rng.choice([1] * 30 + [20]) for name in columns
        }
        predictions = {
            name: round(row[TARGET] + error, 4) for name, error in errors.items()
        }
        null_overrides = {columns[2]: None} if row["study_id"] == 2 else {}
        is_test = row["study_id"] != 3 and rng.random() < 0.4
        rows.append(
            row
            | predictions
            | null_overrides
            | {"split": "test" if is_test else "train"}
        )
    return _duplicate_and_shuffle(rng, _inject_missing_values(rng, rows, columns, 0.03))


def _make_importance_scores(rng: Random) -> list[dict]:
    features_by_study = {
        study_id: list(FEATURE_CATALOG) for study_id in (1, 2, 3, 4, 9)
    }
    features_by_study[5] = ["month_sin", "co2_ppm", "no_such_column"]
    rows = [
        {
            "study_id": study_id,
            "feature": feature,
            "category": FEATURE_CATALOG.get(feature, "GHG"),
        }
        | {
            method: round(rng.uniform(-0.2, 1), 1)
            for method in (*IMPORTANCE_METHODS, "permutation_std")
        }
        for study_id, features in features_by_study.items()
        for feature in features
    ]
    return _inject_missing_values(rng, rows, IMPORTANCE_METHODS, 0.08)


def _make_gas_text(monthly_rows: list[dict], column: str) -> str:
    valid_lines = [
        f"{row['year']} {row['month']:3}\t0.0 {row[column]} -1" for row in monthly_rows
    ]
    malformed_lines = [
        "",
        "1990 1",
        "19x0 1 0 1.0",
        "1990 13 0 1.0",
        "1990 2 0 n/a",
        "1990 3 0 371.2d",
        "1990 4 0 inf",
    ]
    return "\r\n".join(
        [
            "# year month decimal average",
            "1990 5 0 NaN",
            *valid_lines,
            *malformed_lines,
            "1990 6 0 -99.99",
        ]
    )


def _make_grid_text(rng: Random, monthly_rows: list[dict]) -> str:
    lines = [
        "Anomalies in hundredths",
        "Year Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec J-D",
    ]
    for start in range(0, len(monthly_rows), 12):
        cells = [
            str(round(100 * row[TARGET] + rng.gauss(0, 5)))
            for row in monthly_rows[start : start + 12]
        ]
        cells[rng.randrange(12)] = rng.choice(["****", "999", "1.5"])
        lines.append(" ".join([str(monthly_rows[start]["year"]), *cells, "0"]))
    return "\n".join([*lines, "1990" + " 7" * 13, "2101" + " 7" * 13, "1991 1 2 3", ""])


def _make_landed_files(rng: Random) -> dict[str, list[dict]]:
    gas_files, grid_files, yearly_files = [], [], []
    headers = {
        1: "country,year,co2,land_use_change",
        2: 'Entity,"Year, CE",Annual CO2 emissions,land_use_emissions',
    }
    for study_id, header in headers.items():
        monthly_rows = make_monthly_rows(rng, 1988, 120)
        for name, column in GAS_COLUMNS.items():
            bodies = ["1988 1 0 1.0", _make_gas_text(monthly_rows[6:], column), None]
            gas_files += [
                {"study_id": study_id, "gas": name, "body": body} for body in bodies
            ]
        for region in EDGE_CASE_REGIONS[: 5 - study_id]:
            primary_body = (
                None
                if region == "Global"
                else _make_grid_text(rng, monthly_rows[:48] + monthly_rows[60:])
            )
            fetches = [(0, primary_body), (1, _make_grid_text(rng, monthly_rows))]
            grid_files += [
                {"study_id": study_id, "region": region, "mirror": mirror, "body": body}
                for mirror, body in fetches
            ]
        records = [
            f'{entity}, {year} ,{rng.choice([year % 9, "n/a"])},{year % 5}'
            for year in range(1989, 1996)
            for entity in ('"Atlantis, Old"', "World", "Rest of world")
        ]
        yearly_files.append(
            {
                "study_id": study_id,
                "body": "\n".join(
                    [header, *records, "", "World,1996", "World,soon,1,1"]
                ),
            }
        )
    gas_files.append({"study_id": 3, "gas": "co2", "body": "<html>not found</html>"})
    grid_files.append({"study_id": 3, "region": "Global", "mirror": 0, "body": None})
    yearly_files += [
        {"study_id": 3, "body": "name,value\nWorld,1"},
        {"study_id": 4, "body": None},
    ]
    return {
        name: [
            row | {"file_id": n, "fetched_at": START + timedelta(days=n // 2)}
            for n, row in enumerate(files)
        ]
        for name, files in {
            "gas_files": gas_files,
            "grid_files": grid_files,
            "yearly_files": yearly_files,
        }.items()
    }


@cache
def odd_tables() -> dict[str, list[dict]]:
    """Return sample rows for every input table, skewed toward study 1 and station 1."""
    rng = Random(7)
    panel = _make_panel(rng)
    events = [
        ("Plain", date(1982, 4, 1), 24, -0.4),
        ("Overlapping", date(1983, 1, 1), 6, None),
        ("Empty", date(1984, 1, 1), 0, -0.1),
        ("Early", date(1960, 6, 1), 36, -0.3),
        ("Ancient", date(1815, 4, 1), 12, math.nan),
    ]
    return {
        "panel_rows": panel,
        "panel_revisions": _make_revisions(rng, panel),
        "single_series": _make_single_series(rng),
        "station_readings": _make_readings(rng),
        "past_predictions": _make_predictions(rng, panel),
        "past_scores": _make_importance_scores(rng),
        "solar_months": _inject_missing_values(
            rng, make_monthly_rows(rng, 1985, 480), ("solar_w_m2",), 0.02
        ),
        "eruptions": [
            dict(zip(INPUT_SCHEMAS["eruptions"].names, event)) for event in events
        ],
        "feature_catalog": [
            {"feature": feature, "feature_no": feature_no, "category": category}
            for feature_no, (feature, category) in enumerate(
                FEATURE_CATALOG.items(), start=1
            )
        ],
        **_make_landed_files(rng),
    }
