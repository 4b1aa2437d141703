from datetime import date

import numpy as np
from pytest import approx

from warmtrace.plans.causality import granger_tests
from warmtrace.sources.schemas import build_schema


def brute_force_granger(months, temperature, driver):
    def first_difference(values, month):
        return (
            values[month] - values[month - 1]
            if month in months and month - 1 in months
            else np.nan
        )

    rows = [
        [
            first_difference(values, month - lag)
            for values in (temperature, driver)
            for lag in range(13)
        ]
        for month in months
    ]
    rows = np.delete(rows, 13, axis=1)
    rows = rows[~np.isnan(rows).any(axis=1)]
    y = rows[:, 0]
    x = np.column_stack([np.ones(len(rows)), rows[:, 1:]])
    rss_restricted, rss_full = (
        np.sum((y - x[:, :n] @ np.linalg.lstsq(x[:, :n], y, rcond=1e-9)[0]) ** 2)
        for n in (13, 25)
    )
    return (
        len(rows),
        rss_restricted,
        rss_full,
        (rss_restricted - rss_full) / 12 / (rss_full / (len(rows) - 25)),
    )


def test_granger_detects_leading_driver_and_drops_months_with_missing_lags(table):
    rng = np.random.default_rng(0)
    drivers = {
        "co2_ppm": rng.normal(size=200),
        "ch4_ppb": rng.normal(size=200),
        "n2o_ppb": np.arange(200) * 0.1,
    }
    temperature = np.roll(drivers["co2_ppm"], 3) + rng.normal(0, 0.1, 200)
    drivers["ch4_ppb"][150] = np.nan
    months = [month for month in range(200) if month != 70]

    def make_row(region, month):
        values = (values[month] for values in (temperature, *drivers.values()))
        return 1, region, date(2000 + month // 12, month % 12 + 1, 1), *values

    rows = [
        *(make_row("NH", month) for month in months * 2),
        *(make_row("nh", month) for month in range(47)),
        make_row("SH", 0),
    ]
    panel_df = table(
        build_schema("study_id", "region", "date", "temp_anomaly_c", *drivers), rows
    )
    results = {
        (row.region, row.driver): row[3:]
        for row in granger_tests(panel_df, list(drivers)).collect()
    }
    for name, values in drivers.items():
        assert results["NH", name] == approx(
            brute_force_granger(months, temperature, values), abs=1e-8
        )
        assert (results["nh", name], results["SH", name]) == (
            (34, None, None, None),
            (0, None, None, None),
        )
    assert results["NH", "co2_ppm"][-1] > 100 * results["NH", "ch4_ppb"][-1]
