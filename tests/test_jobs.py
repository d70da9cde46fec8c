"""The forecast and exploration jobs from header CSV to written tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from fixtures import DIRTY, DIRTY_COLUMNS
from trendcast.plans import jobs
from trendcast.sources.observations import CSV_OPTIONS
from trendcast.sources.sinks import read_metrics


def write_dirty_csv(folder: str) -> str:
    """Write the made-up dirty lines as a header CSV file."""
    path = os.path.join(folder, "observations.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(DIRTY_COLUMNS) + "\n")
        for row in DIRTY:
            f.write(",".join("" if v is None else v for v in row) + "\n")
    return path


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_forecast_job_end_to_end(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        folder = tempfile.mkdtemp(prefix="job-")
        data = write_dirty_csv(folder)
        raw = spark.read.options(**CSV_OPTIONS).csv(data)
        tables = jobs.forecast_tables(raw)
        out = os.path.join(folder, "out")
        jobs.write_tables({k: v for k, v in tables.items() if k != "metrics"}, out)
        jobs.write_metrics(tables["metrics"], os.path.join(out, "metrics"))
        series = spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(os.path.join(out, "series"))
        assert sorted((r[0], r[1]) for r in series.collect()) == [(2010, 30.0), (2015, 40.0), (2020, 45.0)]
        group = spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(os.path.join(out, "group_forecast"))
        assert [(r[0], r[1], r[2]) for r in group.collect()] == [("AA", 2030, pytest.approx(75.0))]
        for name in ("forecast_linear", "forecast_forest", "forecast_poly"):
            back = spark.read.options(**CSV_OPTIONS).csv(os.path.join(out, name))
            assert back.columns == ["year", "pred", "lower", "upper"] and back.count() == 10
        metrics = {r["model"]: r for r in read_metrics(spark, os.path.join(out, "metrics")).collect()}
        assert set(metrics) == {"linear", "forest", "poly2"}
        assert metrics["linear"]["coefficients"] == [pytest.approx(1.5)]
        assert metrics["poly2"]["rmse"] == pytest.approx(0.0, abs=1e-9)
        assert metrics["forest"]["intercept"] is None
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_forecast_job_overwrites_and_refuses_reversed_horizon(spark):
    folder = tempfile.mkdtemp(prefix="job-")
    data = write_dirty_csv(folder)
    out = os.path.join(folder, "out")
    assert jobs.run_forecast_job(spark, data, out, 2021, 2025).count() == 3
    assert jobs.run_forecast_job(spark, data, out, 2021, 2030).count() == 3
    linear = spark.read.options(**CSV_OPTIONS).csv(os.path.join(out, "forecast_linear"))
    assert linear.count() == 10
    with pytest.raises(ValueError):
        jobs.run_forecast_job(spark, data, out, 2030, 2021)


def test_command_line(spark):
    folder = tempfile.mkdtemp(prefix="cli-")
    data = write_dirty_csv(folder)
    out = os.path.join(folder, "out")
    jobs.main(["forecast", "--data_path", data, "--out_dir", out, "--start", "2021", "--end", "2023"])
    assert spark.read.options(**CSV_OPTIONS).csv(os.path.join(out, "forecast_poly")).count() == 3
    jobs.main(["explore", "--data_path", data, "--out_dir", os.path.join(folder, "eda")])
    sections = spark.read.options(**CSV_OPTIONS).csv(os.path.join(folder, "eda", "sections"))
    assert sections.count() == 3 + 3 + 3


def test_explore_sections(spark):
    folder = tempfile.mkdtemp(prefix="eda-")
    raw = spark.read.options(**CSV_OPTIONS).csv(write_dirty_csv(folder))
    tables = jobs.explore_tables(spark, raw)
    rows = {(r["section"], r["group_value"]): (r["avg_rate"], r["rank"]) for r in tables["sections"].collect()}
    assert rows[("yearly", "2010")] == (30.0, 1)
    assert rows[("location", None)] == (50.0, 1)
    assert rows[("stratum", "Women")][1] == 1
    assert tables["schema_report"].count() == len(DIRTY_COLUMNS)
    assert tables["preview"].where("stage = 'clean'").count() == 5


def test_written_tables_equal_the_queries(spark, sf001):
    from support import assert_same_rows
    from trendcast.plans import groups, national, series

    out = tempfile.mkdtemp(prefix="forecast-")
    metrics = {r["model"]: r for r in jobs.forecast_job(spark, sf001, out).collect()}
    assert set(metrics) == {"linear", "forest", "poly2"}

    def back(name, schema):
        return [tuple(r) for r in spark.read.options(**CSV_OPTIONS).schema(schema).csv(os.path.join(out, name)).collect()]

    band = "year bigint, pred double, lower double, upper double"
    assert_same_rows(back("series", "year int, death_rate double"),
                     [tuple(r) for r in series.yearly_mean(spark, sf001).collect()], rel=1e-9)
    assert_same_rows(back("forecast_linear", band),
                     [tuple(r) for r in national.linear_forecast(spark, sf001).collect()], rel=1e-9)
    assert_same_rows(back("forecast_poly", band),
                     [tuple(r) for r in national.poly_forecast(spark, sf001).collect()], rel=1e-9)
    assert_same_rows(back("forecast_forest", band),
                     [tuple(r) for r in national.forest_forecast(spark, sf001).collect()], rel=1e-9)
    assert_same_rows(back("group_forecast", "location_abbr string, year bigint, predicted_rate double"),
                     [tuple(r) for r in groups.location_forecast(spark, sf001).collect()], rel=1e-9)
    comparison = back("comparison", "series string, year bigint, value double, lower double, upper double")
    assert len(comparison) == 11 + 30
    assert metrics["linear"]["coefficients"] == pytest.approx(
        national.linear_metrics(spark, sf001).first()["coefficients"], rel=1e-9)


def test_explore_job_writes_its_profiles(spark, sf0001):
    from support import assert_same_rows
    from trendcast.plans import profiles

    out = tempfile.mkdtemp(prefix="explore-")
    sections = jobs.explore_job(spark, sf0001, out)
    assert {r["section"] for r in sections.collect()} == {"yearly", "location", "stratum"}
    summary = spark.read.options(**CSV_OPTIONS).schema(
        "column string, count bigint, mean double, stddev double, min string, max string"
    ).csv(os.path.join(out, "column_summary"))
    # CSV reads empty text back as NULL.
    expected = [tuple(None if v == "" else v for v in r) for r in profiles.column_summary(spark, sf0001).collect()]
    assert_same_rows([tuple(r) for r in summary.collect()], expected, rel=1e-9)
    report = spark.read.options(**CSV_OPTIONS).csv(os.path.join(out, "schema_report"))
    assert report.count() == 22
    missing = spark.read.options(**CSV_OPTIONS).csv(os.path.join(out, "missing_counts"))
    assert missing.count() == 1 and len(missing.columns) == 22
    assert spark.read.options(**CSV_OPTIONS).csv(os.path.join(out, "preview")).count() == 10


def test_command_line_on_camel_case_headers(spark):
    folder = tempfile.mkdtemp(prefix="cli-")
    path = os.path.join(folder, "rates.csv")
    # Made-up lines in the release files' own header style.
    with open(path, "w", encoding="utf-8") as f:
        f.write("Year,LocationAbbr,Stratification1,Data_Value,Note\n")
        for row in DIRTY:
            f.write(",".join("" if v is None else v for v in row) + "\n")
    out = os.path.join(folder, "out")
    jobs.main(["forecast", "--data_path", path, "--out_dir", out])
    group = spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(os.path.join(out, "group_forecast"))
    assert [(r[0], r[1], r[2]) for r in group.collect()] == [("AA", 2030, pytest.approx(75.0))]
    series = spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(os.path.join(out, "series"))
    assert sorted((r[0], r[1]) for r in series.collect()) == [(2010, 30.0), (2015, 40.0), (2020, 45.0)]


def test_location_forecast_writes_its_table(spark, sf0001):
    from support import assert_same_rows
    from trendcast.plans import groups

    out = tempfile.mkdtemp(prefix="group-")
    written = groups.location_forecast(spark, sf0001, out)
    assert_same_rows([tuple(r) for r in written.collect()],
                     [tuple(r) for r in groups.location_forecast(spark, sf0001).collect()], rel=1e-12)
