"""Per-group trends: every qualifying group fitted in one pass over the data.

Rows are reduced to one per (group, year) by a hash aggregate with map-side
partial aggregation, then each group's line or polynomial is fitted from those
means. The number of groups has no effect on the number of scans or jobs, and
a group holding a third of all rows costs no more than any other after the
first partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendcast.functions.polynomial import window_center_scale
from trendcast.operators import aggregates as agg
from trendcast.operators import trends
from trendcast.plans.common import (
    BACKTEST_TEST,
    BACKTEST_TRAIN,
    CLEAN_ROWS_CTE,
    HISTORY,
    HORIZON,
    MIN_PERIODS,
    MIN_ROWS,
    TARGET_YEAR,
    Z,
    check_horizon,
    clean_rows,
)
from trendcast.sources.observations import CSV_OPTIONS
from trendcast.sources.sinks import write_tables


def group_series(clean_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean and row count per (keys, year); rows with a NULL key are dropped."""
    return agg.period_means(clean_df, "year", "data_value", keys, drop_null_keys=True)


def group_line_forecast(clean_df: DataFrame, keys: Sequence[str], target: int = TARGET_YEAR,
                        min_rows: int = MIN_ROWS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Each qualifying group's line through its yearly means, at ``target``."""
    series = group_series(clean_df, keys)
    return trends.line_forecasts(series, keys, "year", "rate", "n_rows", target, min_rows, min_periods)


def _forecast(spark: SparkSession, data_dir: str, keys: list[str]) -> DataFrame:
    return group_line_forecast(clean_rows(spark, data_dir), keys).orderBy(*keys)


def location_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per state code, the trend line at 2030, for all qualifying codes at once.

    With ``out_dir`` the table is also written there as ``group_forecast``
    (header CSV, sorted by code) and the written table is returned.
    """
    out = _forecast(spark, data_dir, ["location_abbr"])
    if out_dir is None:
        return out
    path = write_tables({"group_forecast": out}, out_dir)["group_forecast"]
    return spark.read.options(**CSV_OPTIONS).schema(out.schema).csv(path)


def place_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place id, the trend line at 2030."""
    return _forecast(spark, data_dir, ["location_id"])


def stratum_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sex group, the trend line at 2030."""
    return _forecast(spark, data_dir, ["stratification1"])


def location_stratum_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state code and sex group, the trend line at 2030."""
    return _forecast(spark, data_dir, ["location_abbr", "stratification1"])


def topic_location_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and state code, the trend line at 2030."""
    return _forecast(spark, data_dir, ["topic_id", "location_abbr"])


def group_fits(clean_df: DataFrame, keys: Sequence[str], degree: int, window: tuple[int, int] = HISTORY,
               min_rows: int = MIN_ROWS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Fit table per qualifying group: centred coefficients, counts and metrics."""
    c, s = window_center_scale(*window)
    series = group_series(clean_df, keys)
    rows = trends.polynomial_rows(series, keys, "year", "rate", degree, c, s)
    summary = trends.fit_summary(rows, keys, "rate", degree, n_rows="n_rows")
    guard = ((F.col("n_rows") >= min_rows) & (F.col("n_periods") >= max(min_periods, degree + 1))
             & F.col("_a0").isNotNull())
    return summary.where(guard)


def location_horizon_forecast(spark: SparkSession, data_dir: str,
                              horizon: tuple[int, int] = HORIZON, z: float = Z) -> DataFrame:
    """Per state code and horizon year: the line's forecast with the group's own band."""
    check_horizon(*horizon)
    c, s = window_center_scale(*HISTORY)
    fits = group_fits(clean_rows(spark, data_dir), ["location_abbr"], 1)
    years = trends.expand_years(fits, horizon[0], horizon[1])
    banded = trends.banded_predictions(years, 1, c, s, z)
    return banded.select("location_abbr", "year", "pred", "lower", "upper")


def location_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state code: slope, intercept, in-sample RMSE and R2, row and year counts."""
    c, s = window_center_scale(*HISTORY)
    fits = group_fits(clean_rows(spark, data_dir), ["location_abbr"], 1)
    coeffs = trends.raw_coefficient_array(1, c, s)
    return fits.select(
        "location_abbr",
        coeffs[0].alias("slope"),
        coeffs[1].alias("intercept"),
        "rmse",
        "r2",
        "n_rows",
        F.col("n_periods").cast("bigint").alias("n_periods"),
    )


def _poly_at_target(spark: SparkSession, data_dir: str, key: str, target: int) -> DataFrame:
    c, s = window_center_scale(*HISTORY)
    fits = group_fits(clean_rows(spark, data_dir), [key], 2, min_periods=3)
    at = fits.withColumn("year", F.lit(target).cast("bigint"))
    banded = trends.banded_predictions(at, 2, c, s, 0.0)
    return banded.select(key, "year", F.col("pred").alias("predicted_rate"))


def location_poly_forecast(spark: SparkSession, data_dir: str, target: int = TARGET_YEAR) -> DataFrame:
    """Per state code, the least-squares quadratic through its yearly means, at 2030."""
    return _poly_at_target(spark, data_dir, "location_abbr", target)


def place_poly_forecast(spark: SparkSession, data_dir: str, target: int = TARGET_YEAR) -> DataFrame:
    """Per place id, the least-squares quadratic through its yearly means, at 2030.

    Many small groups, many of them below the three rows and three years a
    quadratic needs; all are fitted in the same one-pass plan.
    """
    return _poly_at_target(spark, data_dir, "location_id", target)


def location_trend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying state codes ranked by trend slope, steepest rise first."""
    series = group_series(clean_rows(spark, data_dir), ["location_abbr"])
    x = F.col("year").cast("double")
    fits = series.groupBy("location_abbr").agg(
        F.sum("n_rows").alias("_n_rows"),
        F.count(F.lit(1)).alias("_n_periods"),
        F.regr_slope(F.col("rate"), x).alias("slope"),
    )
    qualified = fits.where((F.col("_n_rows") >= MIN_ROWS) & (F.col("_n_periods") >= MIN_PERIODS)
                           & F.col("slope").isNotNull())
    return agg.rank_rows(qualified, "slope", ["location_abbr"]).select("location_abbr", "slope", "rank")


def location_backtest(spark: SparkSession, data_dir: str, train: tuple[int, int] = BACKTEST_TRAIN,
                      test: tuple[int, int] = BACKTEST_TEST) -> DataFrame:
    """Per state code, the line fitted on training years scored on later years."""
    keys = ["location_abbr"]
    c, s = window_center_scale(*train)
    in_train = F.col("year").between(*train)
    series = group_series(clean_rows(spark, data_dir), keys)
    rows = trends.polynomial_rows(series, keys, "year", "rate", 1, c, s, train=in_train)
    rows = rows.withColumn("_train_rows", F.sum(F.when(in_train, F.col("n_rows"))).over(Window.partitionBy(*keys)))
    fitted = (F.col("_train_rows") >= MIN_ROWS) & (F.col("_np") >= MIN_PERIODS) & F.col("_a0").isNotNull()
    tested = rows.where(fitted & F.col("year").between(*test))
    return tested.select(
        "location_abbr",
        "year",
        F.col("rate").alias("observed"),
        F.col("_fitted").alias("pred"),
        (F.col("_fitted") - F.col("rate")).alias("error"),
    )


# Reference SQL (DuckDB) for the queries above: per-group lines with regr_*
# in centred form, per-group quadratics in the closed form documented in
# trendcast.plans.national.
def _group_line_cte(keys: str, train: str = "") -> str:
    not_null = " AND ".join(f"{k.strip()} IS NOT NULL" for k in keys.split(","))
    return f"""s AS (
  SELECT {keys}, year, avg(data_value) AS rate, count(*) AS n FROM clean
  WHERE {not_null} GROUP BY {keys}, year
),
f AS (
  SELECT {keys}, sum(n) AS n_rows, count(*) AS n_periods, regr_slope(rate, year) AS sl,
         regr_avgx(rate, year) AS ax, regr_avgy(rate, year) AS ay
  FROM s {train} GROUP BY {keys}
)"""


def _group_forecast_sql(keys: str) -> str:
    return f"""WITH {CLEAN_ROWS_CTE}, {_group_line_cte(keys)}
SELECT {keys}, CAST(2030 AS BIGINT) AS year, ay + sl * (2030 - ax) AS predicted_rate
FROM f WHERE n_rows >= 3 AND n_periods >= 2 ORDER BY {keys}"""


LOCATION_FORECAST_SQL = _group_forecast_sql("location_abbr")
PLACE_FORECAST_SQL = _group_forecast_sql("location_id")
STRATUM_FORECAST_SQL = _group_forecast_sql("stratification1")
LOCATION_STRATUM_FORECAST_SQL = _group_forecast_sql("location_abbr, stratification1")
TOPIC_LOCATION_FORECAST_SQL = _group_forecast_sql("topic_id, location_abbr")

_GROUP_RESID = """r AS (
  SELECT location_abbr, sum(power(rate - (ay + sl * (year - ax)), 2)) AS sse,
         sum(power(rate - ay, 2)) AS sst
  FROM s JOIN f USING (location_abbr) GROUP BY location_abbr
),
g AS (SELECT * FROM f JOIN r USING (location_abbr) WHERE n_rows >= 3 AND n_periods >= 2)"""

LOCATION_HORIZON_FORECAST_SQL = f"""WITH {CLEAN_ROWS_CTE}, {_group_line_cte("location_abbr")}, {_GROUP_RESID},
p AS (SELECT location_abbr, h.range AS year, ay + sl * (h.range - ax) AS pred, sqrt(sse / n_periods) AS rmse
      FROM g, range(2021, 2031) h)
SELECT location_abbr, CAST(year AS BIGINT) AS year, pred, pred - 1.96e0 * rmse AS lower,
       pred + 1.96e0 * rmse AS upper
FROM p"""

LOCATION_METRICS_SQL = f"""WITH {CLEAN_ROWS_CTE}, {_group_line_cte("location_abbr")}, {_GROUP_RESID}
SELECT location_abbr, sl AS slope, ay - sl * ax AS intercept, sqrt(sse / n_periods) AS rmse,
       CASE WHEN sst > 0 THEN 1 - sse / sst END AS r2, CAST(n_rows AS BIGINT) AS n_rows, n_periods
FROM g"""

LOCATION_TREND_RANKING_SQL = f"""WITH {CLEAN_ROWS_CTE}, {_group_line_cte("location_abbr")}
SELECT location_abbr, sl AS slope,
       CAST(row_number() OVER (ORDER BY sl DESC, location_abbr ASC) AS INTEGER) AS rank
FROM f WHERE n_rows >= 3 AND n_periods >= 2"""

def _group_poly_sql(key: str) -> str:
    return f"""WITH {CLEAN_ROWS_CTE},
s AS (
  SELECT {key}, year, avg(data_value) AS rate, count(*) AS n FROM clean
  WHERE {key} IS NOT NULL GROUP BY {key}, year
),
m AS (
  SELECT {key}, sum(n) AS n_rows, count(*) AS n_periods,
         var_pop(year - 2015.0) AS vu, var_pop(power(year - 2015.0, 2)) AS vq,
         covar_pop(year - 2015.0, power(year - 2015.0, 2)) AS cuq, covar_pop(year - 2015.0, rate) AS cuy,
         covar_pop(power(year - 2015.0, 2), rate) AS cqy, avg(year - 2015.0) AS au,
         avg(power(year - 2015.0, 2)) AS aq, avg(rate) AS ay
  FROM s GROUP BY {key}
),
b AS (
  SELECT {key}, n_rows, n_periods, ay, au, aq,
         (cuy * vq - cqy * cuq) / (vu * vq - cuq * cuq) AS b1,
         (cqy * vu - cuy * cuq) / (vu * vq - cuq * cuq) AS b2
  FROM m WHERE n_rows >= 3 AND n_periods >= 3
)
SELECT {key}, CAST(2030 AS BIGINT) AS year,
       (ay - b1 * au - b2 * aq) + 15.0 * (b1 + 15.0 * b2) AS predicted_rate
FROM b"""


LOCATION_POLY_FORECAST_SQL = _group_poly_sql("location_abbr")
PLACE_POLY_FORECAST_SQL = _group_poly_sql("location_id")

LOCATION_BACKTEST_SQL = f"""WITH {CLEAN_ROWS_CTE}, {_group_line_cte("location_abbr", "WHERE year BETWEEN 2010 AND 2017")}
SELECT s.location_abbr, s.year, s.rate AS observed, ay + sl * (s.year - ax) AS pred,
       ay + sl * (s.year - ax) - s.rate AS error
FROM s JOIN f USING (location_abbr)
WHERE s.year BETWEEN 2018 AND 2020 AND f.n_rows >= 3 AND f.n_periods >= 2"""
