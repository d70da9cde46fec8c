"""The operators on another schema: orders read as yearly observations.

Period: the order year; measure: the order's total price; groups: the
customer's nation and the customer. History 1995-2000, horizon 2001-2010.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trendcast.operators import aggregates, trends
from trendcast.operators.cleaning import CleaningRules, clean
from trendcast.plans import national

RULES = CleaningRules(period="year", value="o_totalprice", history_start=1995, history_end=2000)


@pytest.fixture(scope="module")
def orders_rows(spark, sf001):
    def table(name):
        return spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))

    joined = (table("orders").join(table("customer"), F.col("o_custkey") == F.col("c_custkey"))
              .join(table("nation"), F.col("c_nationkey") == F.col("n_nationkey")))
    return clean(joined.withColumn("year", F.year("o_orderdate")), RULES)


def test_national_fits(spark, orders_rows):
    assert orders_rows.count() == 13692
    series = aggregates.period_means(orders_rows, "year", "o_totalprice", mean="death_rate")
    line = national.fit_table(series, 1, (1995, 2000)).first()
    assert line["coefficients"][0] == pytest.approx(1059.69, abs=0.01)
    assert line["rmse"] == pytest.approx(2712.90, abs=0.01)
    summary = national.polynomial_summary(series, 1, (1995, 2000))
    fc = {r["year"]: r["pred"] for r in national.forecast_rows(summary, 1, (2001, 2010), 1.96, (1995, 2000)).collect()}
    assert fc[2001] == pytest.approx(254329.64, abs=0.01)
    assert fc[2010] == pytest.approx(263866.81, abs=0.01)
    quad = national.polynomial_summary(series, 2, (1995, 2000))
    fc2 = {r["year"]: r["pred"] for r in national.forecast_rows(quad, 2, (2001, 2010), 1.96, (1995, 2000)).collect()}
    assert fc2[2010] == pytest.approx(126333.14, abs=0.01)


def test_group_forecasts(spark, orders_rows):
    nations = aggregates.period_means(orders_rows, "year", "o_totalprice", ["n_name"])
    by_nation = {r["n_name"]: r["predicted_rate"] for r in
                 trends.line_forecasts(nations, ["n_name"], "year", "rate", "n_rows", 2010).collect()}
    assert len(by_nation) == 25
    assert by_nation["NATION_0"] == pytest.approx(228518.65, abs=0.01)
    customers = aggregates.period_means(orders_rows, "year", "o_totalprice", ["o_custkey"])
    forecasts = trends.line_forecasts(customers, ["o_custkey"], "year", "rate", "n_rows", 2010)
    assert forecasts.count() == 1486
    support = customers.groupBy("o_custkey").agg(F.sum("n_rows").alias("n"))
    assert support.where("n < 3").count() == 11
