"""How often and in how many parts rows move, for steps whose files may be very large."""

from __future__ import annotations

import re

import pytest

from trendcast.operators import revisions
from trendcast.operators.calibration import rolling_forecasts
from trendcast.operators.history import value_versions
from trendcast.plans import history, selection
from trendcast.plans.common import observations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_fitted_in_as_many_parts_as_repeated_rows_are_worth(spark):
    series = spark.createDataFrame([(1, year, float(year)) for year in range(2000, 2021)], "place long, year int, value double")
    lines = rolling_forecasts(series, ["place"], "year", "value", (2010, 2020), 10, 5)
    assert "REPARTITION_BY_NUM" in _plan(lines) and "REPARTITION_BY_COL" not in _plan(lines)


def test_panel_features_are_computed_once(spark, sf0001):
    assert "Window" not in _plan(selection.panel_forecast(spark, sf0001))


def test_versions_deal_lines_once(spark, sf0001):
    assert _plan(value_versions(observations(spark, sf0001))).count("Exchange hashpartitioning") == 1


def test_replayed_forecasts_deal_lines_once(spark, sf0001):
    plan = _plan(history.vintage_backtest(spark, sf0001))
    assert plan.count("Exchange hashpartitioning(location_id") == 1


@pytest.mark.parametrize("query", [value_versions, revisions.duplicate_lines])
def test_parts_grow_with_the_lines(spark, sf0001, monkeypatch, query):
    monkeypatch.setattr(revisions, "PART_LINES", 100)
    lines = observations(spark, sf0001)
    first = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", _plan(query(lines)))
    assert first == [str(lines.count() // 100 + 1)]
