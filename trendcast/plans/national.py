"""National trend models: line, polynomial and forest fits, forecasts, backtests.

The national series is the yearly mean of all clean rows, at most one row
per year of the history window. Fits run in the centred period; raw
coefficients are derived for reporting only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.functions.polynomial import window_center_scale
from trendcast.operators import trends
from trendcast.operators.aggregates import sort_bounded
from trendcast.operators.forest import ForestSettings, fit_forest, forest_scores
from trendcast.sources.checkpoints import materialize
from trendcast.plans.common import (
    BACKTEST_TEST,
    BACKTEST_TRAIN,
    HISTORY,
    HORIZON,
    YEARLY_CTE,
    Z,
    check_horizon,
    clean_rows,
    national_series,
    null_double,
)

def polynomial_summary(series: DataFrame, degree: int, window: tuple[int, int] = HISTORY) -> DataFrame:
    """One-row fit table of the national polynomial of ``degree``."""
    c, s = window_center_scale(*window)
    rows = trends.polynomial_rows(series, [], "year", "death_rate", degree, c, s)
    return trends.fit_summary(rows, [], "death_rate", degree, n_rows="n_rows")


def fit_table(series: DataFrame, degree: int, window: tuple[int, int] = HISTORY) -> DataFrame:
    """The national fit with raw coefficients (highest power first) and metrics."""
    c, s = window_center_scale(*window)
    summary = polynomial_summary(series, degree, window)
    return summary.withColumn("coefficients", trends.raw_coefficient_array(degree, c, s))


def metrics_row(fit: DataFrame, model: str, degree: int) -> DataFrame:
    """Evaluation row: model, rmse, r2, intercept and coefficients.

    The line reports ``[slope]`` as its coefficients; polynomials report all
    coefficients, highest power first. All NULL when the fit is NULL.
    """
    coeffs = F.col("coefficients")
    listed = F.when(coeffs.isNotNull(), F.slice(coeffs, 1, 1)) if degree == 1 else coeffs
    return fit.select(
        F.lit(model).alias("model"),
        "rmse",
        "r2",
        F.element_at(coeffs, degree + 1).alias("intercept"),
        listed.alias("coefficients"),
    )


def forecast_rows(fit: DataFrame, degree: int, horizon: tuple[int, int], z: float = Z,
                  window: tuple[int, int] = HISTORY) -> DataFrame:
    """Banded forecasts for each horizon year, sorted by year."""
    check_horizon(*horizon)
    c, s = window_center_scale(*window)
    years = trends.expand_years(fit, horizon[0], horizon[1])
    banded = trends.banded_predictions(years, degree, c, s, z)
    return sort_bounded(banded.select("year", "pred", "lower", "upper"), "year")


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return national_series(clean_rows(spark, data_dir))


def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope and intercept of the least-squares line through the yearly means."""
    fit = fit_table(_series(spark, data_dir), 1)
    return fit.select(
        F.element_at("coefficients", 1).alias("slope"),
        F.element_at("coefficients", 2).alias("intercept"),
        F.col("n_periods").cast("bigint").alias("n_periods"),
    )


def linear_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample RMSE and R2 of the national line."""
    return metrics_row(fit_table(_series(spark, data_dir), 1), "linear", 1)


def linear_forecast(spark: SparkSession, data_dir: str, horizon: tuple[int, int] = HORIZON) -> DataFrame:
    """National line forecast with a fixed-width band for each horizon year."""
    check_horizon(*horizon)
    return forecast_rows(polynomial_summary(_series(spark, data_dir), 1), 1, horizon)


def poly_fit(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    """Raw-year coefficients (highest power first) of the national polynomial."""
    fit = fit_table(_series(spark, data_dir), degree)
    return fit.select("coefficients", F.col("n_periods").cast("bigint").alias("n_periods"))


def poly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample RMSE and R2 of the national quadratic."""
    return metrics_row(fit_table(_series(spark, data_dir), 2), "poly2", 2)


def poly_forecast(spark: SparkSession, data_dir: str, horizon: tuple[int, int] = HORIZON,
                  degree: int = 2) -> DataFrame:
    """National polynomial forecast with a band for each horizon year."""
    check_horizon(*horizon)
    return forecast_rows(polynomial_summary(_series(spark, data_dir), degree), degree, horizon)


def cubic_forecast(spark: SparkSession, data_dir: str, horizon: tuple[int, int] = HORIZON) -> DataFrame:
    """National cubic forecast with a band for each horizon year."""
    return poly_forecast(spark, data_dir, horizon, degree=3)


def forest_results(series: DataFrame, horizon: tuple[int, int] = HORIZON, z: float = Z,
                   settings: ForestSettings = ForestSettings()) -> tuple[DataFrame, DataFrame]:
    """Fit the forest once; return its metrics row and banded forecasts.

    The series (one row per history period) is checkpointed first: fitting
    makes several passes over it, and none of them should rescan the input.
    """
    check_horizon(*horizon)
    spark = series.sparkSession
    series = materialize(series)
    model = fit_forest(series, "year", "death_rate", settings)
    years = spark.range(horizon[0], horizon[1] + 1).select(F.col("id").alias("year"))
    return forest_scores(model, series, years, "year", "death_rate", z)


def forest_forecast(spark: SparkSession, data_dir: str, horizon: tuple[int, int] = HORIZON) -> DataFrame:
    """Random-forest forecast of the yearly means with a band."""
    return sort_bounded(forest_results(_series(spark, data_dir), horizon)[1], "year")


def forest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample RMSE and R2 of the national random forest."""
    return forest_results(_series(spark, data_dir))[0]


def comparison(series: DataFrame, linear: DataFrame, poly: DataFrame, forest: DataFrame) -> DataFrame:
    """Observed series and the three forecasts side by side."""
    observed = series.select(
        F.lit("observed").alias("series"),
        F.col("year").cast("bigint").alias("year"),
        F.col("death_rate").alias("value"),
        null_double().alias("lower"),
        null_double().alias("upper"),
    )

    def tagged(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("series"), "year", F.col("pred").alias("value"), "lower", "upper")

    return (observed.unionByName(tagged(linear, "linear")).unionByName(tagged(poly, "poly2"))
            .unionByName(tagged(forest, "forest")))


def forecast_comparison(spark: SparkSession, data_dir: str, horizon: tuple[int, int] = HORIZON) -> DataFrame:
    """Observed national series and the line, quadratic and forest forecasts."""
    check_horizon(*horizon)
    series = materialize(_series(spark, data_dir))
    linear = forecast_rows(polynomial_summary(series, 1), 1, horizon)
    poly = forecast_rows(polynomial_summary(series, 2), 2, horizon)
    forest = forest_results(series, horizon)[1]
    return comparison(series, linear, poly, forest)


def backtest(series: DataFrame, degree: int, train: tuple[int, int] = BACKTEST_TRAIN,
             test: tuple[int, int] = BACKTEST_TEST) -> DataFrame:
    """Fit on the training years, score each test year that has rows."""
    c, s = window_center_scale(*train)
    in_train = F.col("year").between(*train)
    rows = trends.polynomial_rows(series, [], "year", "death_rate", degree, c, s, train=in_train)
    tested = rows.where(F.col("year").between(*test))
    out = tested.select(
        "year",
        F.col("death_rate").alias("observed"),
        F.col("_fitted").alias("pred"),
        (F.col("_fitted") - F.col("death_rate")).alias("error"),
    )
    return sort_bounded(out, "year")


def linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """National line fitted on 2010-2017, scored on 2018-2020."""
    return backtest(_series(spark, data_dir), 1)


def poly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """National quadratic fitted on 2010-2017, scored on 2018-2020."""
    return backtest(_series(spark, data_dir), 2)


# Reference SQL (DuckDB) for the queries above. The line uses regr_* in
# centred form; the quadratic uses the closed form in u = year - x0, q = u^2:
# with det = var(u) var(q) - cov(u, q)^2,
#   b1 = (cov(u, y) var(q) - cov(q, y) cov(u, q)) / det
#   b2 = (cov(q, y) var(u) - cov(u, y) cov(u, q)) / det
#   b0 = avg(y) - b1 avg(u) - b2 avg(q)
# and raw coefficients [b2, b1 - 2 b2 x0, b0 - b1 x0 + b2 x0^2].
def _line_cte(source: str, where: str = "") -> str:
    return f"""line AS (
  SELECT count(*) AS n, regr_slope(death_rate, year) AS s, regr_avgx(death_rate, year) AS ax,
         regr_avgy(death_rate, year) AS ay
  FROM {source} {where}
)"""


def _quad_cte(source: str, x0: float, where: str = "") -> str:
    return f"""quad_in AS (
  SELECT death_rate AS y, year - {x0} AS u, (year - {x0}) * (year - {x0}) AS q FROM {source} {where}
),
quad_m AS (
  SELECT count(*) AS n, var_pop(u) AS vu, var_pop(q) AS vq, covar_pop(u, q) AS cuq,
         covar_pop(u, y) AS cuy, covar_pop(q, y) AS cqy, avg(u) AS au, avg(q) AS aq, avg(y) AS ay
  FROM quad_in
),
quad AS (
  SELECT n, b1, b2, ay - b1 * au - b2 * aq AS b0 FROM (
    SELECT n, ay, au, aq,
           CASE WHEN n >= 3 THEN (cuy * vq - cqy * cuq) / (vu * vq - cuq * cuq) END AS b1,
           CASE WHEN n >= 3 THEN (cqy * vu - cuy * cuq) / (vu * vq - cuq * cuq) END AS b2
    FROM quad_m)
)"""


_X0 = 2015.0
_LINE_PRED = "CASE WHEN n >= 2 THEN ay + s * (year - ax) END"
_QUAD_PRED = f"b0 + (year - {_X0}) * (b1 + (year - {_X0}) * b2)"

LINEAR_FIT_SQL = f"""WITH {YEARLY_CTE}, {_line_cte("yearly")}
SELECT CASE WHEN n >= 2 THEN s END AS slope, CASE WHEN n >= 2 THEN ay - s * ax END AS intercept,
       n AS n_periods FROM line"""

_LINE_RESID = f"""resid AS (
  SELECT sum(power(death_rate - ({_LINE_PRED}), 2)) AS sse, sum(power(death_rate - ay, 2)) AS sst
  FROM yearly, line
)"""

LINEAR_METRICS_SQL = f"""WITH {YEARLY_CTE}, {_line_cte("yearly")}, {_LINE_RESID}
SELECT 'linear' AS model, CASE WHEN n >= 2 THEN sqrt(sse / n) END AS rmse,
       CASE WHEN n >= 2 AND sst > 0 THEN 1 - sse / sst END AS r2,
       CASE WHEN n >= 2 THEN ay - s * ax END AS intercept, CASE WHEN n >= 2 THEN [s] END AS coefficients
FROM line, resid"""

LINEAR_FORECAST_SQL = f"""WITH {YEARLY_CTE}, {_line_cte("yearly")}, {_LINE_RESID},
h AS (SELECT range AS year FROM range(2021, 2031)),
p AS (SELECT h.year, {_LINE_PRED} AS pred, CASE WHEN n >= 2 THEN sqrt(sse / n) END AS rmse
      FROM h, line, resid)
SELECT CAST(year AS BIGINT) AS year, pred, pred - 1.96e0 * rmse AS lower, pred + 1.96e0 * rmse AS upper
FROM p ORDER BY year"""

POLY_FIT_SQL = f"""WITH {YEARLY_CTE}, {_quad_cte("yearly", _X0)}
SELECT CASE WHEN n >= 3 THEN [b2, b1 - 2 * b2 * {_X0}, b0 - b1 * {_X0} + b2 * {_X0} * {_X0}] END AS coefficients,
       n AS n_periods
FROM quad"""

_QUAD_RESID = f"""resid AS (
  SELECT sum(power(death_rate - ({_QUAD_PRED}), 2)) AS sse,
         sum(power(death_rate - (SELECT avg(death_rate) FROM yearly), 2)) AS sst
  FROM yearly, quad
)"""

POLY_METRICS_SQL = f"""WITH {YEARLY_CTE}, {_quad_cte("yearly", _X0)}, {_QUAD_RESID}
SELECT 'poly2' AS model, CASE WHEN n >= 3 THEN sqrt(sse / n) END AS rmse,
       CASE WHEN n >= 3 AND sst > 0 THEN 1 - sse / sst END AS r2,
       CASE WHEN n >= 3 THEN b0 - b1 * {_X0} + b2 * {_X0} * {_X0} END AS intercept,
       CASE WHEN n >= 3 THEN [b2, b1 - 2 * b2 * {_X0}, b0 - b1 * {_X0} + b2 * {_X0} * {_X0}] END AS coefficients
FROM quad, resid"""

POLY_FORECAST_SQL = f"""WITH {YEARLY_CTE}, {_quad_cte("yearly", _X0)}, {_QUAD_RESID},
h AS (SELECT range AS year FROM range(2021, 2031)),
p AS (SELECT h.year, {_QUAD_PRED} AS pred, CASE WHEN n >= 3 THEN sqrt(sse / n) END AS rmse FROM h, quad, resid)
SELECT CAST(year AS BIGINT) AS year, pred, pred - 1.96e0 * rmse AS lower, pred + 1.96e0 * rmse AS upper
FROM p ORDER BY year"""

LINEAR_BACKTEST_SQL = f"""WITH {YEARLY_CTE}, {_line_cte("yearly", "WHERE year BETWEEN 2010 AND 2017")},
p AS (SELECT year, death_rate, {_LINE_PRED} AS pred FROM yearly, line WHERE year BETWEEN 2018 AND 2020)
SELECT year, death_rate AS observed, pred, pred - death_rate AS error FROM p ORDER BY year"""

POLY_BACKTEST_SQL = f"""WITH {YEARLY_CTE}, {_quad_cte("yearly", _X0, "WHERE year BETWEEN 2010 AND 2017")},
p AS (SELECT year, death_rate, {_QUAD_PRED} AS pred FROM yearly, quad WHERE year BETWEEN 2018 AND 2020)
SELECT year, death_rate AS observed, pred, pred - death_rate AS error FROM p ORDER BY year"""
