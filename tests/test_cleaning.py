"""Cleaning, quarantine, profiles and rankings on dirty lines."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fixtures import DIRTY, DIRTY_COLUMNS
from trendcast.operators import aggregates as agg
from trendcast.operators import profiling
from trendcast.operators.cleaning import CleaningRules, clean, rejected
from trendcast.operators.trends import line_forecasts


@pytest.fixture
def dirty(spark):
    schema = ", ".join(f"{c} string" for c in DIRTY_COLUMNS)
    return spark.createDataFrame(DIRTY, schema)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_clean_rows_and_means(spark, dirty, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = clean(dirty)
        assert rows.count() == 6
        assert rows.schema["year"].dataType.simpleString() == "int"
        assert rows.schema["data_value"].dataType.simpleString() == "double"
        means = {r["year"]: r["rate"] for r in agg.period_means(rows, "year", "data_value").collect()}
        assert means == {2010: 30.0, 2015: 40.0, 2020: 45.0}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_keep_not_finite(spark, dirty):
    rows = clean(dirty, CleaningRules(finite_only=False))
    assert rows.count() == 7
    means = {r["year"]: r["rate"] for r in agg.period_means(rows, "year", "data_value").collect()}
    assert math.isnan(means[2014])


def test_rejected_law_and_reasons(spark, dirty):
    bad = rejected(dirty, carry=("location_abbr",))
    assert bad.count() + clean(dirty).count() == dirty.count()
    reasons = {(r["year"], r["data_value"]): r["reason"] for r in bad.collect()}
    assert reasons[("2009", "999")] == "out_of_window"
    assert reasons[("2010 - 2019", "999")] == "bad_year"
    assert reasons[("2012", None)] == "missing_value"
    assert reasons[("2013", "NA")] == "missing_value"
    assert reasons[("2014", "NaN")] == "not_finite"


def test_rankings(spark, dirty):
    rows = clean(dirty)
    loc = agg.rank_rows(agg.group_means(rows, ["location_abbr"], "data_value"), "avg_rate", ["location_abbr"])
    assert [(r["location_abbr"], r["avg_rate"], r["rank"]) for r in loc.orderBy("rank").collect()] == [
        (None, 50.0, 1), ("BB", 45.0, 2), ("AA", 25.0, 3)]
    strata = agg.rank_rows(agg.group_means(rows, ["stratification1"], "data_value"), "avg_rate",
                           ["stratification1"]).orderBy("rank").collect()
    assert [r["stratification1"] for r in strata] == ["Women", "Men", None]
    assert strata[0]["avg_rate"] == pytest.approx(38.333333, abs=1e-6)


def test_ties_ordered_by_key(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), (None, 1.0), ("c", 2.0)], "k string, v double")
    ranked = agg.rank_rows(agg.group_means(df, ["k"], "v"), "avg_rate", ["k"]).orderBy("rank").collect()
    assert [r["k"] for r in ranked] == ["c", None, "a", "b"]
    top = agg.top_k(agg.group_means(df, ["k"], "v"), "avg_rate", ["k"], 2).orderBy("rank").collect()
    assert [(r["k"], r["rank"]) for r in top] == [("c", 1), (None, 2)]


def test_missing_counts_after_cleaning(spark, dirty):
    counts = profiling.missing_counts(clean(dirty)).first().asDict()
    assert [counts[c] for c in DIRTY_COLUMNS] == [0, 1, 1, 0, 2]


def test_missing_counts_any_column_type(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 1, 1), True, "x", float("nan")), (None, None, None, None)],
        "d date, b boolean, t string, v double",
    )
    assert profiling.missing_counts(df).first().asDict() == {"d": 1, "b": 1, "t": 1, "v": 2}


def test_group_forecast_on_dirty(spark, dirty):
    rows = clean(dirty)
    series = agg.period_means(rows, "year", "data_value", ["location_abbr"])
    got = {r["location_abbr"]: r["predicted_rate"]
           for r in line_forecasts(series, ["location_abbr"], "year", "rate", "n_rows", 2030).collect()}
    assert got == {"AA": pytest.approx(75.0)}


def test_column_summary(spark):
    df = spark.createDataFrame(
        [("b", 1, 2.0, dt.datetime(2020, 1, 2, 3, 4, 5)), ("a", 3, None, dt.datetime(2021, 1, 1, 0, 0, 0, 500000)),
         (None, None, None, None)],
        "t string, i bigint, d double, ts timestamp",
    )
    rows = {r["column"]: r for r in profiling.column_summary(df).collect()}
    assert rows["t"]["count"] == 2 and rows["t"]["min"] == "a" and rows["t"]["mean"] is None
    assert rows["i"]["mean"] == 2.0 and rows["i"]["stddev"] == pytest.approx(math.sqrt(2))
    assert rows["d"]["stddev"] is None and rows["d"]["max"] == "2.0"
    assert rows["ts"]["min"] == "2020-01-02 03:04:05" and rows["ts"]["max"] == "2021-01-01 00:00:00.5"


def test_grid_cells(spark):
    df = spark.createDataFrame([(-1.0, 1.0, 2.0), (-0.5, 1.99, 4.0), (None, 1.0, 9.0), (float("nan"), 1.0, 9.0)],
                               "x double, y double, v double")
    got = [tuple(r) for r in agg.grid_means(df, "x", "y", "v").collect()]
    assert sorted(got) == [(-1, 1, 2, 3.0)]


def test_distributed_ranking_equals_one_window(spark):
    import random

    rnd = random.Random(5)
    # Made-up scores with many ties, a NULL key, NULL and NaN scores.
    rows = [(f"k{i:04d}", float(rnd.randint(0, 40))) for i in range(900)]
    rows += [(None, 7.0), ("n1", None), ("n2", float("nan")), ("n3", None)]
    df = spark.createDataFrame(rows, "k string, s double").repartition(7)
    expected = {r["k"]: r["rank"] for r in agg.rank_rows(df, "s", ["k"]).collect()}
    for buckets in (1, 4, 64):
        got = {r["k"]: r["rank"] for r in agg.rank_rows_distributed(df, "s", ["k"], buckets=buckets).collect()}
        assert got == expected
