"""Queries whose result SQL cannot state exactly, checked by brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from support import assert_same_rows, duck_rows, exact_polyfit
from trendcast.plans import jobs, national, profiles, scenarios, series
from trendcast.plans.common import CLEAN_ROWS_CTE, YEARLY_CTE


def _values_by(sql_key: str, data_dir: str) -> dict:
    _, rows = duck_rows(f"WITH {CLEAN_ROWS_CTE} SELECT {sql_key}, data_value FROM clean", data_dir)
    groups = defaultdict(list)
    for k, v in rows:
        groups[k].append(v)
    return {k: sorted(v) for k, v in groups.items()}


def _within_rank(values: list[float], q: float, got: float) -> bool:
    """A value of the group whose rank is within 1% of n of q * n.

    In groups too small for any rank to come that close, the bound is one
    rank, which an exact answer always meets.
    """
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= max(0.01 * n, 1.0) for r in ranks)


def test_approx_yearly_quantiles(spark, sf001):
    truth = _values_by("year", sf001)
    rows = series.approx_yearly_quantiles(spark, sf001).collect()
    assert {r["year"] for r in rows} == set(truth)
    for r in rows:
        vals = truth[r["year"]]
        assert r["n_rows"] == len(vals)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _within_rank(vals, q, r[name]), (r["year"], name)


def test_approx_location_median(spark, sf001):
    truth = _values_by("location_abbr", sf001)
    rows = series.approx_location_median(spark, sf001).collect()
    assert {r["location_abbr"] for r in rows} == set(truth)
    for r in rows:
        assert r["n_rows"] == len(truth[r["location_abbr"]])
        assert _within_rank(truth[r["location_abbr"]], 0.5, r["median"])


def test_approx_distinct_places(spark, sf001):
    _, exact = duck_rows(f"WITH {CLEAN_ROWS_CTE} SELECT location_abbr, count(DISTINCT location_id), count(*) "
                         "FROM clean GROUP BY location_abbr", sf001)
    truth = {k: (d, n) for k, d, n in exact}
    rows = series.approx_distinct_places(spark, sf001).collect()
    assert len(rows) == len(truth)
    for r in rows:
        d, n = truth[r["location_abbr"]]
        assert r["n_rows"] == n
        assert abs(r["n_places"] - d) <= 0.05 * d and (r["n_places"] == 0) == (d == 0)


def _yearly(data_dir: str) -> list[tuple[int, float]]:
    _, rows = duck_rows(f"WITH {YEARLY_CTE} SELECT year, death_rate FROM yearly ORDER BY year", data_dir)
    return rows


def _band_rows(points, degree, horizon, z):
    xs = [p[0] for p in points]
    ys = [p[1] for p in points]
    if len(points) < degree + 1:
        return None
    c = exact_polyfit(xs, ys, degree)

    def at(x):
        return sum(ci * float(x) ** (degree - i) for i, ci in enumerate(c))

    # Evaluate in a centred form for accuracy: refit in x - mean(x).
    mid = sum(xs) / len(xs)
    cc = exact_polyfit([x - mid for x in xs], ys, degree) if all(float(x - mid).is_integer() for x in xs) else None

    def at_centred(x):
        if cc is None:
            return at(x)
        u = x - mid
        return sum(ci * float(u) ** (degree - i) for i, ci in enumerate(cc))

    rmse = math.sqrt(sum((y - at_centred(x)) ** 2 for x, y in points) / len(points))
    return [(y, at_centred(y), at_centred(y) - z * rmse, at_centred(y) + z * rmse)
            for y in range(horizon[0], horizon[1] + 1)]


def test_cubic_forecast(spark, sf001):
    expected = _band_rows(_yearly(sf001), 3, (2021, 2030), 1.96)
    got = [tuple(r) for r in national.cubic_forecast(spark, sf001).collect()]
    assert_same_rows(got, expected, rel=1e-6)


def test_scenario_forecast(spark, sf001):
    _, scen = duck_rows("SELECT scenario_id, history_start, history_end, horizon_start, horizon_end, degree, z, "
                        "topic, stratification1 FROM scenarios", sf001)
    expected = []
    for sid, hs, he, h0, h1, degree, z, topic, strat in scen:
        cond = [f"year BETWEEN {hs} AND {he}"]
        if topic is not None:
            cond.append(f"topic = '{topic}'")
        if strat is not None:
            cond.append(f"stratification1 = '{strat}'")
        sql = (f"WITH {CLEAN_ROWS_CTE.replace('WHEN _year NOT BETWEEN 2010 AND 2020', 'WHEN false')} "
               f"SELECT year, avg(data_value) FROM clean WHERE {' AND '.join(cond)} GROUP BY year ORDER BY year")
        _, points = duck_rows(sql, sf001)
        if h0 > h1:
            continue
        rows = _band_rows(points, degree, (h0, h1), z)
        if rows:
            expected += [(sid,) + r for r in rows]
    got = [tuple(r) for r in scenarios.scenario_forecast(spark, sf001).collect()]
    assert_same_rows(got, expected, rel=1e-6)
    report = {r["scenario_id"]: r["status"] for r in scenarios.scenario_report(spark, sf001).collect()}
    assert len(report) == len(scen)
    assert set(report.values()) <= {"ok", "reversed_horizon", "too_few_periods", "invalid_degree"}
    assert {sid for sid, *_ in expected} == {k for k, v in report.items() if v == "ok"}


def test_scenario_metrics(spark, sf001):
    _, scen = duck_rows("SELECT scenario_id, history_start, history_end, degree, topic, stratification1 "
                        "FROM scenarios", sf001)
    got = {r["scenario_id"]: r for r in scenarios.scenario_metrics(spark, sf001).collect()}
    open_window = CLEAN_ROWS_CTE.replace("WHEN _year NOT BETWEEN 2010 AND 2020", "WHEN false")
    for sid, hs, he, degree, topic, strat in scen:
        cond = [f"year BETWEEN {hs} AND {he}"]
        if topic is not None:
            cond.append(f"topic = '{topic}'")
        if strat is not None:
            cond.append(f"stratification1 = '{strat}'")
        _, points = duck_rows(f"WITH {open_window} SELECT year, avg(data_value) FROM clean "
                              f"WHERE {' AND '.join(cond)} GROUP BY year ORDER BY year", sf001)
        if len(points) < degree + 1:
            assert sid not in got
            continue
        row = got[sid]
        expected = exact_polyfit([p[0] for p in points], [p[1] for p in points], degree)
        assert row["degree"] == degree and row["n_periods"] == len(points)
        assert row["coefficients"] == pytest.approx(expected, rel=1e-6)
        assert row["rmse"] >= 0 and (row["r2"] is None or row["r2"] <= 1)


def test_forecast_comparison_parts(spark, sf001):
    comp = national.forecast_comparison(spark, sf001)
    rows = defaultdict(list)
    for r in comp.collect():
        rows[r["series"]].append((r["year"], r["value"], r["lower"], r["upper"]))
    assert_same_rows(rows["observed"], [(y, v, None, None) for y, v in _yearly(sf001)])
    assert_same_rows(rows["linear"], [tuple(r) for r in national.linear_forecast(spark, sf001).collect()])
    assert_same_rows(rows["poly2"], [tuple(r) for r in national.poly_forecast(spark, sf001).collect()])
    forest = rows["forest"]
    assert len(forest) == 10 and len({v for _, v, _, _ in forest}) == 1


def test_preview_rows_are_lines_of_their_stage(spark, sf0001):
    out = profiles.preview(spark, sf0001).collect()
    assert sum(r["stage"] == "raw" for r in out) == 5 and sum(r["stage"] == "clean" for r in out) == 5
    raw = {tuple(r) for r in spark.read.parquet(f"{sf0001}/observations.parquet").select(
        "year", "location_abbr", "stratification1", "data_value", "release_id").collect()}
    for r in out:
        if r["stage"] == "raw":
            assert (r["year"], r["location_abbr"], r["stratification1"], r["data_value"], r["release_id"]) in raw
        else:
            assert 2010 <= int(r["year"]) <= 2020 and math.isfinite(float(r["data_value"]))


def test_metrics_sink_round_trip(spark, sf001):
    back = {r["model"]: tuple(r) for r in jobs.metrics_sink(spark, sf001).collect()}
    assert set(back) == {"linear", "forest", "poly2"}
    assert_same_rows([back["linear"]], [tuple(r) for r in national.linear_metrics(spark, sf001).collect()], rel=1e-9)
    assert_same_rows([back["poly2"]], [tuple(r) for r in national.poly_metrics(spark, sf001).collect()], rel=1e-9)
    assert back["forest"][1] >= 0 and back["forest"][3] is None and back["forest"][4] is None
