"""Stored forecast scenarios: every scenario of a table run in one job.

A scenario names its own history window, topic and sex-group filters,
polynomial degree, horizon, band multiplier, target year and group guards.
Rather than one job per scenario, clean rows are first reduced to sums and
counts per (year, topic, sex group) - a table whose size is bounded by those
domains, not by the data - and joined to the scenarios' window years on
``year``. Every scenario's series then comes out of one aggregation, and
every scenario's fit out of one windowed solve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.functions.polynomial import window_center_scale
from trendcast.operators import trends
from trendcast.operators.cleaning import CleaningRules, clean
from trendcast.plans.common import TYPED_LINES_CTE, observations
from trendcast.sources.observations import read_table

# Cleaning with an open window: each scenario applies its own.
ALL_YEARS = CleaningRules(history_start=None, history_end=None)

SCENARIO_FILTERS = ("topic", "stratification1")


def scenarios_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenarios")


def _window_years(scenarios: DataFrame) -> DataFrame:
    """One row per scenario and year of its history window."""
    return trends.expand_years(scenarios, F.col("history_start"), F.col("history_end"), name="year").withColumn(
        "year", F.col("year").cast("int")
    )


def _matches(prefix: str) -> Column:
    cond = F.lit(True)
    for c in SCENARIO_FILTERS:
        cond = cond & (F.col(f"{prefix}{c}").isNull() | (F.col(c) == F.col(f"{prefix}{c}")))
    return cond


def scenario_series(clean_all: DataFrame, scenarios: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Yearly means per scenario (and ``keys``) inside each scenario's window.

    Clean rows are reduced per (keys, year, topic, sex group) before meeting
    the scenarios, so the join sees aggregated rows only.
    """
    keys = list(keys)
    if keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        clean_all = clean_all.where(cond)
    cube = clean_all.groupBy(*keys, "year", *SCENARIO_FILTERS).agg(
        F.sum("data_value").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    wanted = _window_years(scenarios).select(
        "scenario_id", "year", *[F.col(c).alias(f"s_{c}") for c in SCENARIO_FILTERS]
    )
    joined = cube.join(wanted, "year").where(_matches("s_"))
    return joined.groupBy("scenario_id", *keys, "year").agg(
        (F.sum("_sum") / F.sum("_n")).alias("rate"), F.sum("_n").cast("bigint").alias("n_rows")
    )


def _max_degree(scenarios: DataFrame) -> int:
    """The largest valid degree among the scenarios (a single scalar)."""
    top = scenarios.where(F.col("degree") >= 0).agg(F.max("degree")).first()[0]
    return int(top) if top is not None else 0


def scenario_fits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Per scenario: its settings, fitted polynomial and in-sample metrics."""
    scen = scenarios_table(spark, data_dir)
    big = _max_degree(scen)
    series = scenario_series(clean(observations(spark, data_dir), ALL_YEARS), scen)
    settings = scen.select(
        "scenario_id", "degree", "history_start", "history_end", "horizon_start", "horizon_end", "z"
    )
    with_settings = series.join(settings, "scenario_id")
    c, s = window_center_scale(F.col("history_start"), F.col("history_end"))
    rows = trends.polynomial_rows(
        with_settings.withColumns({"_c": c, "_s": s}), ["scenario_id"], "year", "rate",
        F.col("degree"), F.col("_c"), F.col("_s"), max_degree=big,
    )
    summary = trends.fit_summary(rows, ["scenario_id"], "rate", big, n_rows="n_rows",
                                 carry=["degree", "horizon_start", "horizon_end", "z", "_c", "_s"])
    return summary, big


def scenario_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid scenario's banded polynomial forecast over its horizon."""
    fits, big = scenario_fits(spark, data_dir)
    usable = fits.where(F.col("_a0").isNotNull() & (F.col("degree") >= 0))
    years = trends.expand_years(usable, F.col("horizon_start"), F.col("horizon_end"))
    banded = trends.banded_predictions(years, big, F.col("_c"), F.col("_s"), F.col("z"))
    return banded.select("scenario_id", "year", "pred", "lower", "upper")


def scenario_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fitted scenario: its polynomial in the raw year and in-sample metrics.

    Coefficients are listed highest power first, degree + 1 of them; RMSE is
    ``sqrt(SSE / n)`` and R2 ``1 - SSE / SST`` over the scenario's yearly
    points. Scenarios that cannot be fitted have no row (see scenario_report).
    """
    fits, big = scenario_fits(spark, data_dir)
    usable = fits.where(F.col("_a0").isNotNull() & (F.col("degree") >= 0))
    coeffs = trends.raw_coefficient_array(big, F.col("_c"), F.col("_s"), F.col("degree"))
    return usable.select(
        "scenario_id", "degree", F.col("n_periods").cast("bigint").alias("n_periods"),
        coeffs.alias("coefficients"), "rmse", "r2",
    )


def scenario_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scenario with its status: 'ok' or why it gives no forecast rows."""
    scen = scenarios_table(spark, data_dir)
    fits, _ = scenario_fits(spark, data_dir)
    joined = scen.select("scenario_id", "label", "degree", "horizon_start", "horizon_end").join(
        fits.select("scenario_id", "n_periods", "_a0"), "scenario_id", "left"
    )
    n = F.coalesce(F.col("n_periods"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("horizon_start") > F.col("horizon_end"), F.lit("reversed_horizon"))
        .when(F.col("degree") < 0, F.lit("invalid_degree"))
        .when(n < F.col("degree") + 1, F.lit("too_few_periods"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("scenario_id", "label", n.alias("n_periods"), status.alias("status"))


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scenario and horizon year; reversed horizons give none."""
    scen = scenarios_table(spark, data_dir)
    return trends.expand_years(scen, F.col("horizon_start"), F.col("horizon_end")).select("scenario_id", "year")


def invalid_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenarios whose horizon starts after it ends."""
    scen = scenarios_table(spark, data_dir)
    return scen.where(F.col("horizon_start") > F.col("horizon_end")).select(
        "scenario_id", "label", "horizon_start", "horizon_end"
    )


def scenario_location_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scenario and state code, the line at the scenario's target year."""
    scen = scenarios_table(spark, data_dir)
    series = scenario_series(clean(observations(spark, data_dir), ALL_YEARS), scen, ["location_abbr"])
    guards = scen.select("scenario_id", "target_year", "min_rows", "min_periods")
    keyed = series.join(guards, "scenario_id")
    keys = ["scenario_id", "location_abbr", "target_year", "min_rows", "min_periods"]
    out = trends.line_forecasts(keyed, keys, "year", "rate", "n_rows", F.col("target_year"),
                                F.col("min_rows"), F.col("min_periods"))
    return out.select("scenario_id", "location_abbr", "year", "predicted_rate")


# Reference SQL (DuckDB) for the queries above.
FORECAST_HORIZON_SQL = """
SELECT scenario_id, CAST(unnest(range(horizon_start, horizon_end + 1)) AS BIGINT) AS year
FROM scenarios WHERE horizon_start <= horizon_end"""

INVALID_HORIZONS_SQL = """
SELECT scenario_id, label, horizon_start, horizon_end FROM scenarios WHERE horizon_start > horizon_end"""

SCENARIO_REPORT_SQL = f"""WITH {TYPED_LINES_CTE},
ok AS (
  SELECT _year AS year, topic, stratification1 FROM typed
  WHERE _year IS NOT NULL AND _value IS NOT NULL AND isfinite(_value)
),
n AS (
  SELECT sc.scenario_id, count(DISTINCT o.year) AS n_periods
  FROM scenarios sc JOIN ok o
    ON o.year BETWEEN sc.history_start AND sc.history_end
   AND (sc.topic IS NULL OR o.topic = sc.topic)
   AND (sc.stratification1 IS NULL OR o.stratification1 = sc.stratification1)
  GROUP BY sc.scenario_id
)
SELECT sc.scenario_id, sc.label, CAST(coalesce(n.n_periods, 0) AS BIGINT) AS n_periods,
       CASE WHEN sc.horizon_start > sc.horizon_end THEN 'reversed_horizon'
            WHEN sc.degree < 0 THEN 'invalid_degree'
            WHEN coalesce(n.n_periods, 0) < sc.degree + 1 THEN 'too_few_periods'
            ELSE 'ok' END AS status
FROM scenarios sc LEFT JOIN n ON sc.scenario_id = n.scenario_id"""

SCENARIO_LOCATION_FORECAST_SQL = f"""WITH {TYPED_LINES_CTE},
ok AS (
  SELECT _year AS year, _value AS v, location_abbr, topic, stratification1 FROM typed
  WHERE _year IS NOT NULL AND _value IS NOT NULL AND isfinite(_value) AND location_abbr IS NOT NULL
),
s AS (
  SELECT sc.scenario_id, o.location_abbr, o.year, avg(o.v) AS rate, count(*) AS n
  FROM ok o JOIN scenarios sc
    ON o.year BETWEEN sc.history_start AND sc.history_end
   AND (sc.topic IS NULL OR o.topic = sc.topic)
   AND (sc.stratification1 IS NULL OR o.stratification1 = sc.stratification1)
  GROUP BY sc.scenario_id, o.location_abbr, o.year
),
f AS (
  SELECT scenario_id, location_abbr, sum(n) AS n_rows, count(*) AS n_periods, regr_slope(rate, year) AS sl,
         regr_avgx(rate, year) AS ax, regr_avgy(rate, year) AS ay
  FROM s GROUP BY scenario_id, location_abbr
)
SELECT f.scenario_id, f.location_abbr, CAST(sc.target_year AS BIGINT) AS year,
       ay + sl * (sc.target_year - ax) AS predicted_rate
FROM f JOIN scenarios sc ON f.scenario_id = sc.scenario_id
WHERE n_rows >= sc.min_rows AND n_periods >= greatest(sc.min_periods, 2)"""
