"""The forecast job on orders: mean order value in coming years, overall and per nation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.functions.polynomial import window_center_scale
from trendcast.operators import trends
from trendcast.operators.aggregates import period_means
from trendcast.operators.cleaning import CleaningRules, clean
from trendcast.plans.common import MIN_PERIODS, MIN_ROWS, Z, scratch_dir
from trendcast.plans.jobs import forecast_tables
from trendcast.sources.observations import read_table
from trendcast.sources.sinks import write_metrics, write_tables

HISTORY = (1995, 2000)
HORIZON = (2001, 2010)
TARGET_YEAR = 2010


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in the shape of observation lines: order year, total price, and nation as the location.

    Orders whose customer or nation is unknown stay, without a location.
    """
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_nationkey")
    nations = read_table(spark, data_dir, "nation").groupBy("n_nationkey").agg(F.min("n_name").alias("location_abbr"))
    homes = customers.join(nations, F.col("c_nationkey") == F.col("n_nationkey")).select("c_custkey", "location_abbr")
    orders = read_table(spark, data_dir, "orders").select(
        "o_custkey", F.year("o_orderdate").alias("year"), F.col("o_totalprice").alias("data_value"))
    return orders.join(homes, F.col("o_custkey") == F.col("c_custkey"), "left").select("year", "location_abbr", "data_value")


def banded_group_forecasts(lines: DataFrame, history: tuple[int, int], target: int, z: float = Z) -> DataFrame:
    """Per location, the trend line at ``target`` with the band of its own errors."""
    rows = clean(lines, CleaningRules(history_start=history[0], history_end=history[1]))
    center, scale = window_center_scale(*history)
    fitted = trends.polynomial_rows(period_means(rows, "year", "data_value", ["location_abbr"]), ["location_abbr"],
                                    "year", "rate", 1, center, scale)
    fits = trends.fit_summary(fitted, ["location_abbr"], "rate", 1, n_rows="n_rows")
    enough = fits.where((F.col("n_rows") >= MIN_ROWS) & (F.col("n_periods") >= MIN_PERIODS))
    return trends.banded_predictions(enough.withColumn("year", F.lit(target).cast("bigint")), 1, center, scale, z)


def order_forecast_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, history: tuple[int, int] = HISTORY,
                       horizon: tuple[int, int] = HORIZON, target: int = TARGET_YEAR) -> DataFrame:
    """Forecasts of the mean order value: line and quadratic for all orders, and a line per nation.

    All tables of the forecast job and its evaluation summary are written to
    ``out_dir``, a fresh folder under the checkpoint folder by default.
    """
    lines = order_lines(spark, data_dir)
    tables = forecast_tables(lines, horizon, history, target=target)
    out = out_dir or scratch_dir(spark, "orders")
    write_tables({name: df for name, df in tables.items() if name != "metrics"}, out)
    write_metrics(tables["metrics"], os.path.join(out, "metrics"))
    result = banded_group_forecasts(lines, history, target).select(
        F.col("location_abbr").alias("nation"), F.lit("linear").alias("model"), "year", "pred", "lower", "upper")
    for model, table in (("linear", "forecast_linear"), ("poly2", "forecast_poly")):
        result = result.unionByName(tables[table].select(
            F.lit(None).cast("string").alias("nation"), F.lit(model).alias("model"), "year", "pred", "lower", "upper"))
    return result


# Reference SQL (DuckDB). The quadratic is solved from centred moments.
ORDER_FORECAST_SQL = """WITH lines AS (
  SELECT year(o_orderdate) AS year, o_totalprice AS price, n_name AS nation
  FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
  WHERE year(o_orderdate) BETWEEN 1995 AND 2000 AND isfinite(o_totalprice)
),
means AS (
  SELECT NULL AS nation, year - 1997.5 AS u, avg(price) AS y, count(*) AS n FROM lines GROUP BY year
  UNION ALL
  SELECT nation, year - 1997.5, avg(price), count(*) FROM lines WHERE nation IS NOT NULL GROUP BY nation, year
),
fits AS (
  SELECT nation, count(*) AS k, sum(n) AS n, avg(u) AS mu, avg(u * u) AS mq, avg(y) AS my, regr_slope(y, u) AS slope,
         var_pop(u) AS vu, var_pop(u * u) AS vq, covar_pop(u, u * u) AS cuq, covar_pop(u, y) AS cuy, covar_pop(u * u, y) AS cqy
  FROM means GROUP BY nation
),
models AS (
  SELECT nation, 'linear' AS model, k, n, mu, mq, my, CASE WHEN k >= 2 THEN slope END AS b, 0.0 AS c FROM fits
  UNION ALL
  SELECT nation, 'poly2', k, n, mu, mq, my, CASE WHEN k >= 3 THEN (cuy * vq - cqy * cuq) / (vu * vq - cuq * cuq) END,
         CASE WHEN k >= 3 THEN (cqy * vu - cuy * cuq) / (vu * vq - cuq * cuq) END
  FROM fits WHERE nation IS NULL
),
errors AS (
  SELECT f.nation, model, sqrt(avg((y - my - b * (u - mu) - c * (u * u - mq)) ** 2)) AS rmse
  FROM models f JOIN means m ON f.nation IS NOT DISTINCT FROM m.nation GROUP BY ALL
),
forecasts AS (
  SELECT f.nation, f.model, range AS year,
         my + b * (range - 1997.5 - mu) + c * ((range - 1997.5) ** 2 - mq) AS pred, rmse
  FROM models f JOIN errors e ON f.nation IS NOT DISTINCT FROM e.nation AND f.model = e.model CROSS JOIN range(2001, 2011)
  WHERE f.nation IS NULL OR (range = 2010 AND n >= 3 AND k >= 2)
)
SELECT nation, model, year, pred, pred - 1.96 * rmse AS lower, pred + 1.96 * rmse AS upper FROM forecasts"""
