"""Forecasts of places whose model is chosen by past errors, or trained on all places together."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.operators.aggregates import period_means
from trendcast.operators.calibration import calibrated_forecasts
from trendcast.operators.filling import fill_series
from trendcast.operators.panel import panel_features, predict_panel, train_panel
from trendcast.operators.revisions import CELL, current_values
from trendcast.operators.selection import select_models
from trendcast.plans.common import (
    BACKTEST_TEST,
    CLEAN_ROWS_CTE,
    HISTORY,
    HORIZON,
    TARGET_YEAR,
    Z,
    clean_rows,
    observations,
    scratch_dir,
)
from trendcast.plans.releases import CURRENT_CTE
from trendcast.plans.weighted import ADJUSTED
from trendcast.sources.checkpoints import written
from trendcast.sources.sinks import write_tables

PANEL_TRAIN = (2010, 2019)
PANEL_TARGET = 2020


def model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place, the best of four models on 2018-2020, and its forecast of 2030."""
    series = period_means(clean_rows(spark, data_dir), "year", "data_value", ["location_id"])
    tests = range(BACKTEST_TEST[0], BACKTEST_TEST[1] + 1)
    return select_models(series, ["location_id"], "year", "rate", tests, TARGET_YEAR, Z)


def panel_forecast(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every current value of 2020 next to its forecast by one model trained on all places' earlier years.

    The model is saved (in a fresh folder under the session's checkpoint
    folder unless ``model_dir`` names one) and loaded again for scoring.
    """
    cells = current_values(observations(spark, data_dir)).where(F.col("value").isNotNull()).select(*CELL, "value")
    group = [c for c in CELL if c not in ("location_id", "year")]
    # Training and scoring both read the features.
    features = written(panel_features(cells, "location_id", group, "year", "value", PANEL_TRAIN, PANEL_TARGET))
    folder = model_dir or scratch_dir(spark, "panel-model")
    train_panel(features).write().save(folder)
    scored = predict_panel(PipelineModel.load(folder), features.where(F.col("year") == PANEL_TARGET))
    return scored.select(*CELL, F.col("value").alias("observed"), "baseline", "pred")


def calibrated_forecast_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every place's age-adjusted rate to 2030 per topic, in bands that held for 95 % of past forecasts.

    The forecasts and the widths of their bands are written as header CSV to
    ``out_dir``, a fresh folder under the checkpoint folder by default.
    """
    lines = observations(spark, data_dir).where(" and ".join(f"{name} = '{text}'" for name, text in ADJUSTED.items()))
    series = current_values(lines).where(F.col("value").isNotNull() & (F.col("year") <= HISTORY[1]))
    keys = ["location_id", "topic_id"]
    forecasts, widths = calibrated_forecasts(series, keys, ["topic_id"], "year", "value", HISTORY, HORIZON)
    write_tables({"calibrated_forecast": forecasts, "band_widths": widths}, out_dir or scratch_dir(spark, "calibrated"))
    return forecasts


def filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place and group with a value for each year from 2010 to 2020, estimated where none was reported."""
    keys = [c for c in CELL if c != "year"]
    return fill_series(current_values(observations(spark, data_dir)), keys, "year", "value", *HISTORY).select(
        *CELL, "value", "source", "gap")


MODEL_SELECTION_SQL = f"""WITH {CLEAN_ROWS_CTE},
series AS (
  SELECT location_id, year, avg(data_value) AS rate FROM clean WHERE location_id IS NOT NULL GROUP BY ALL
),
moments AS (
  SELECT o.location_id, o.year AS origin, o.rate AS observed, count(*) AS n, arg_max(s.rate, s.year) AS last,
         avg(s.rate) AS mean, avg(s.rate) + regr_slope(s.rate, s.year) * (o.year - avg(s.year)) AS linear,
         var_pop(s.year - 2015) AS vu, var_pop((s.year - 2015) ** 2) AS vq, covar_pop(s.year - 2015, (s.year - 2015) ** 2) AS cuq,
         covar_pop(s.year - 2015, s.rate) AS cuy, covar_pop((s.year - 2015) ** 2, s.rate) AS cqy,
         avg(s.year - 2015) AS mu, avg((s.year - 2015) ** 2) AS mq, o.year - 2015 AS u
  FROM (SELECT * FROM series UNION ALL SELECT DISTINCT location_id, 2030, NULL::DOUBLE FROM series) o
  JOIN series s ON s.location_id = o.location_id AND s.year < o.year
  WHERE o.year IN (2018, 2019, 2020, 2030) GROUP BY o.location_id, o.year, o.rate
),
fits AS (
  SELECT location_id, origin, observed, last, mean, CASE WHEN n >= 2 THEN linear END AS linear,
         CASE WHEN n >= 3 THEN mean + (u - mu) * (cuy * vq - cqy * cuq) / (vu * vq - cuq * cuq)
                                    + (u * u - mq) * (cqy * vu - cuy * cuq) / (vu * vq - cuq * cuq) END AS poly2
  FROM moments
),
long AS (
  SELECT location_id, origin, observed, unnest([1, 2, 3, 4]) AS place, unnest(['last', 'mean', 'linear', 'poly2']) AS model,
         unnest([last, mean, linear, poly2]) AS pred
  FROM fits
),
tried AS (
  SELECT location_id, place, model, count(observed) AS n_tests, max(CASE WHEN origin = 2030 THEN pred END) AS predicted_rate,
         CASE WHEN count(pred) FILTER (observed IS NOT NULL) = count(observed) THEN sqrt(avg((pred - observed) ** 2)) END AS rmse
  FROM long GROUP BY ALL HAVING count(observed) > 0
),
best AS (
  SELECT * FROM (SELECT *, min(rmse) OVER (PARTITION BY location_id) AS lowest FROM tried)
  WHERE rmse <= lowest + 1e-6 QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY place) = 1
)
SELECT location_id, model, n_tests, rmse, CAST(2030 AS BIGINT) AS year, predicted_rate,
       predicted_rate - 1.96 * rmse AS lower, predicted_rate + 1.96 * rmse AS upper
FROM best"""


CALIBRATED_FORECAST_SQL = f"""WITH {CURRENT_CTE},
s AS (
  SELECT location_id, topic_id, year, value FROM current
  WHERE value IS NOT NULL AND year <= 2020 AND stratification1 = 'Overall' AND stratification2 = 'Overall'
    AND data_value_type = 'Age-adjusted, 3-year average rate'
),
fits AS (
  SELECT location_id, topic_id, c, avg(value) AS my, avg(year) AS mx, regr_slope(value, year) AS b
  FROM s JOIN (SELECT range AS c FROM range(2010, 2021)) ON year BETWEEN c - 10 AND c GROUP BY ALL HAVING count(*) >= 5
),
misses AS (
  SELECT topic_id, year - c AS lead, abs(value - (my + b * (year - mx))) AS error
  FROM fits JOIN s USING (location_id, topic_id) WHERE c < 2020 AND year > c
),
placed AS (
  SELECT *, cume_dist() OVER (PARTITION BY topic_id, lead ORDER BY error) AS share, count(*) OVER (PARTITION BY topic_id, lead) AS n FROM misses
),
widths AS (SELECT topic_id, lead, min(error) FILTER (share >= 0.95) AS width, max(n) AS n FROM placed GROUP BY ALL)
SELECT location_id, f.topic_id, range AS year, my + b * (range - mx) AS pred, my + b * (range - mx) - width AS lower,
       my + b * (range - mx) + width AS upper, coalesce(n, 0) AS n_errors
FROM fits f CROSS JOIN range(2021, 2031) LEFT JOIN widths w ON w.topic_id = f.topic_id AND w.lead = range - 2020 WHERE c = 2020"""

FILLED_SERIES_SQL = f"""WITH {CURRENT_CTE},
k AS (SELECT * FROM current WHERE value IS NOT NULL AND year BETWEEN 2010 AND 2020),
years AS (
  SELECT location_id, topic_id, stratification1, stratification2, data_value_type, CAST(range AS INTEGER) AS year
  FROM (SELECT DISTINCT location_id, topic_id, stratification1, stratification2, data_value_type FROM k) CROSS JOIN range(2010, 2021)
),
sides AS (
  SELECT y.*, max(k.year) FILTER (k.year <= y.year) AS y0, arg_max(value, k.year) FILTER (k.year <= y.year) AS v0,
         min(k.year) FILTER (k.year >= y.year) AS y1, arg_min(value, k.year) FILTER (k.year >= y.year) AS v1
  FROM years y JOIN k USING (location_id, topic_id, stratification1, stratification2, data_value_type) GROUP BY ALL
)
SELECT location_id, year, topic_id, stratification1, stratification2, data_value_type,
       CASE WHEN y0 = year THEN v0 WHEN y0 + y1 IS NOT NULL THEN v0 + (v1 - v0) * (year - y0) / (y1 - y0) ELSE coalesce(v0, v1) END AS value,
       CASE WHEN y0 = year THEN 'reported' WHEN y0 + y1 IS NOT NULL THEN 'interpolated' ELSE 'carried' END AS source,
       least(year - y0, y1 - year) AS gap
FROM sides"""
