"""Line, polynomial and forest fits: hand values, numpy agreement, laws."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from fixtures import CURVED, GUARDS, GUARD_FORECASTS_2030
from support import exact_polyfit
from trendcast.operators import aggregates as agg
from trendcast.operators import trends
from trendcast.operators.forest import ForestSettings, fit_forest, forest_scores
from trendcast.plans import national
from trendcast.plans.common import check_horizon


def series_df(spark, points):
    return spark.createDataFrame([(int(x), float(y), 1) for x, y in points],
                                 "year int, death_rate double, n_rows bigint")


def fit(spark, points, degree, window=(2010, 2020)):
    return national.fit_table(series_df(spark, points), degree, window).first()


def forecast(spark, points, degree, horizon=(2021, 2030)):
    summary = national.polynomial_summary(series_df(spark, points), degree)
    return {r["year"]: r for r in national.forecast_rows(summary, degree, horizon).collect()}


def test_line_on_curved_series(spark):
    row = fit(spark, CURVED, 1)
    assert row["coefficients"] == pytest.approx([1.0, -1619.0], rel=1e-9)
    assert row["rmse"] == pytest.approx(math.sqrt(42), rel=1e-9)
    assert row["r2"] == pytest.approx(0.192308, abs=1e-6)
    fc = forecast(spark, CURVED, 1)
    assert fc[2021]["pred"] == pytest.approx(402.0) and fc[2030]["pred"] == pytest.approx(411.0)
    assert fc[2025]["upper"] - fc[2025]["pred"] == pytest.approx(12.702252, abs=1e-6)


def test_quadratic_on_curved_series(spark):
    row = fit(spark, CURVED, 2)
    assert row["coefficients"] == pytest.approx([0.692308, -2789.0, 2809299.08], rel=1e-6)
    assert row["rmse"] == pytest.approx(2.148345, abs=1e-6)
    assert row["r2"] == pytest.approx(0.911243, abs=1e-6)
    fc = forecast(spark, CURVED, 2)
    assert fc[2021]["pred"] == pytest.approx(420.0, rel=1e-9)
    assert fc[2030]["pred"] == pytest.approx(559.846154, abs=1e-6)
    assert fc[2030]["pred"] - fc[2030]["lower"] == pytest.approx(4.210755, abs=1e-6)


@pytest.mark.parametrize("degree", [1, 2, 3, 4])
def test_matches_numpy_polyfit(spark, degree):
    rng = np.random.default_rng(degree)
    years = np.arange(2005, 2023)
    ys = 300 + 5 * (years - 2014) - 0.4 * (years - 2014) ** 2 + rng.normal(0, 7, len(years))
    points = list(zip(years.tolist(), ys.tolist()))
    window = (2005, 2022)
    row = fit(spark, points, degree, window)
    expected = exact_polyfit(years, ys, degree)
    assert row["coefficients"] == pytest.approx(expected, rel=1e-9)
    assert row["coefficients"] == pytest.approx(np.polyfit(years.astype(float), ys, degree).tolist(), rel=1e-4)
    summary = national.polynomial_summary(series_df(spark, points), degree, window)
    got = {r["year"]: r["pred"] for r in national.forecast_rows(summary, degree, (2023, 2032), 1.96, window).collect()}
    # Raw-year coefficients are ill-conditioned to evaluate; numpy's
    # scaled-domain fit is the accurate reference for predictions.
    scaled = np.polynomial.Polynomial.fit(years.astype(float), ys, degree)
    for y, p in got.items():
        assert p == pytest.approx(float(scaled(y)), rel=1e-9)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.floats(min_value=-1e4, max_value=1e4, allow_nan=False), min_size=3, max_size=11),
    shift=st.integers(min_value=-50, max_value=50),
)
def test_laws_shift_and_order(spark, values, shift):
    points = [(2010 + i, v) for i, v in enumerate(values)]
    base = fit(spark, points, 1)
    reversed_rows = series_df(spark, list(reversed(points))).repartition(3)
    again = national.fit_table(reversed_rows, 1).first()
    assert again["coefficients"] == pytest.approx(base["coefficients"], rel=1e-9, abs=1e-6)
    shifted = fit(spark, [(x + shift, y) for x, y in points], 1, (2010 + shift, 2020 + shift))
    assert shifted["coefficients"][0] == pytest.approx(base["coefficients"][0], rel=1e-9, abs=1e-9)
    assert shifted["rmse"] == pytest.approx(base["rmse"], rel=1e-9, abs=1e-9)
    fc = forecast(spark, points, 1)
    for r in fc.values():
        assert r["lower"] <= r["pred"] <= r["upper"]


def test_too_few_periods_gives_null(spark):
    one = fit(spark, [(2012, 5.0)], 1)
    assert one["coefficients"] is None and one["rmse"] is None
    two = fit(spark, [(2012, 5.0), (2013, 6.0)], 2)
    assert two["coefficients"] is None
    fc = forecast(spark, [(2012, 5.0)], 1)
    assert len(fc) == 10 and all(r["pred"] is None for r in fc.values())


def test_constant_series(spark):
    row = fit(spark, [(2010 + i, 7.25) for i in range(5)], 1)
    assert row["coefficients"][0] == pytest.approx(0.0, abs=1e-12)
    assert row["rmse"] == pytest.approx(0.0, abs=1e-9)
    assert row["r2"] is None


def test_empty_series(spark):
    empty = spark.createDataFrame([], "year int, death_rate double, n_rows bigint")
    row = national.fit_table(empty, 1).first()
    assert row["coefficients"] is None and row["n_periods"] == 0
    with pytest.raises(ValueError):
        national.forest_results(empty)


def test_reversed_horizon_raises():
    with pytest.raises(ValueError):
        check_horizon(2030, 2021)


def test_group_guards(spark):
    df = spark.createDataFrame(GUARDS, "location_abbr string, year int, data_value double")
    series = agg.period_means(df, "year", "data_value", ["location_abbr"])
    got = {r["location_abbr"]: r["predicted_rate"]
           for r in trends.line_forecasts(series, ["location_abbr"], "year", "rate", "n_rows", 2030).collect()}
    assert got.keys() == GUARD_FORECASTS_2030.keys()
    for k, v in GUARD_FORECASTS_2030.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_group_polynomials_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    expected = {}
    for g in range(6):
        years = np.arange(2010, 2021)
        ys = 100 + 10 * g + (g - 3) * (years - 2015) + 0.3 * g * (years - 2015) ** 2 + rng.normal(0, 2, 11)
        rows += [(f"G{g}", int(y), float(v), 1) for y, v in zip(years, ys)]
        expected[f"G{g}"] = np.polyfit(years.astype(float), ys, 2)
    df = spark.createDataFrame(rows, "g string, year int, rate double, n_rows bigint")
    fitted = trends.polynomial_rows(df, ["g"], "year", "rate", 2, 2015.0, 5.0)
    summary = trends.fit_summary(fitted, ["g"], "rate", 2, n_rows="n_rows")
    raw = summary.select("g", trends.raw_coefficient_array(2, 2015.0, 5.0).alias("c")).collect()
    for r in raw:
        assert r["c"] == pytest.approx(expected[r["g"]].tolist(), rel=1e-6)


def test_per_row_degree(spark):
    rows = [("A", 2010 + i, float(v), 1) for i, v in enumerate([3, 5, 4, 8, 9, 12, 11])]
    rows += [("B", 2010 + i, float(v), 1) for i, v in enumerate([1, 4, 9, 16, 25, 36, 49])]
    df = spark.createDataFrame(rows, "g string, year int, rate double, n_rows bigint").withColumn(
        "d", F.when(F.col("g") == "A", 1).otherwise(3))
    fitted = trends.polynomial_rows(df, ["g"], "year", "rate", F.col("d"), 2013.0, 3.0, max_degree=3)
    summary = trends.fit_summary(fitted, ["g"], "rate", 3, carry=["d"])
    out = {r["g"]: r["c"] for r in summary.select(
        "g", trends.raw_coefficient_array(3, 2013.0, 3.0, F.col("d")).alias("c")).collect()}
    xs = np.arange(2010, 2017, dtype=float)
    assert out["A"] == pytest.approx(np.polyfit(xs, [3, 5, 4, 8, 9, 12, 11], 1).tolist(), rel=1e-6)
    assert out["B"] == pytest.approx(np.polyfit(xs, [1, 4, 9, 16, 25, 36, 49], 3).tolist(), rel=1e-6, abs=1e-6)


def test_forest_invariants(spark):
    series = series_df(spark, CURVED)
    model = fit_forest(series, "year", "death_rate", ForestSettings())
    years = spark.range(2021, 2031).select(F.col("id").alias("year"))
    metrics, fc = forest_scores(model, series, years, "year", "death_rate", 1.96)
    rows = fc.orderBy("year").collect()
    assert len(rows) == 10
    preds = {r["pred"] for r in rows}
    assert len(preds) == 1
    p = preds.pop()
    assert 390.0 <= p <= 416.0
    widths = {round(r["upper"] - r["pred"], 9) for r in rows}
    assert len(widths) == 1
    m = metrics.first()
    assert m["rmse"] >= 0 and m["r2"] <= 1 and m["intercept"] is None and m["coefficients"] is None
    assembler = VectorAssembler(inputCols=["_x"], outputCol="_features")
    scored = model.transform(assembler.transform(series.withColumn("_x", F.col("year").cast("double"))))
    evaluator = RegressionEvaluator(labelCol="death_rate", predictionCol="_pred", metricName="rmse")
    assert m["rmse"] == pytest.approx(evaluator.evaluate(scored), rel=1e-9)
    again = fit_forest(series.repartition(4), "year", "death_rate", ForestSettings())
    _, fc2 = forest_scores(again, series, years, "year", "death_rate", 1.96)
    assert {r["pred"] for r in fc2.collect()} == {p}


def test_year_bounded_outputs_come_sorted(spark):
    points = [(2010 + i, float(v)) for i, v in enumerate([5, 3, 8, 1, 9, 2, 7, 4, 6, 0, 10])]
    summary = national.polynomial_summary(series_df(spark, points).repartition(5), 2)
    years = [r["year"] for r in national.forecast_rows(summary, 2, (2021, 2040)).collect()]
    assert years == list(range(2021, 2041))
