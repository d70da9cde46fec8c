"""End-to-end jobs: the forecast job and the exploration job, plus their sinks.

Forecast job: read raw observation lines, clean, reduce once to sums and
counts per (state code, year), derive the national series and the per-state
series from that one small table, fit the line, the quadratic and the forest,
forecast the horizon with bands, forecast every state at the target year, and
write all tables plus the evaluation summary.

The small per-(state, year) table is checkpointed to the session's
checkpoint folder, so every later step reads it instead of
rescanning the input, and a lost executor never forces a rescan either.

Run from the command line::

    python -m trendcast forecast --data_path obs.csv --out_dir out --start 2021 --end 2030
    python -m trendcast explore --data_path obs.csv --out_dir eda
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendcast.operators import profiling, trends
from trendcast.operators.aggregates import rank_rows, sort_bounded, top_k
from trendcast.operators.cleaning import CleaningRules, clean
from trendcast.operators.forest import ForestSettings
from trendcast.plans import national
from trendcast.plans.common import (
    CLEAN_ROWS_CTE,
    HISTORY,
    HORIZON,
    MIN_PERIODS,
    MIN_ROWS,
    TARGET_YEAR,
    TOP_K,
    YEARLY_CTE,
    Z,
    check_horizon,
    observations,
    scratch_dir,
)
from trendcast.plans.profiles import PREVIEW_COLUMNS
from trendcast.sources.checkpoints import materialize
from trendcast.sources.observations import read_observations
from trendcast.sources.sinks import read_back_summary, read_metrics, write_metrics, write_tables

FORECAST_TABLES = ("series", "forecast_linear", "forecast_forest", "forecast_poly", "group_forecast")


def forecast_tables(raw: DataFrame, horizon: tuple[int, int] = HORIZON, history: tuple[int, int] = HISTORY,
                    z: float = Z, target: int = TARGET_YEAR,
                    settings: ForestSettings = ForestSettings()) -> dict[str, DataFrame]:
    """All result tables of the forecast job, keyed by table name, plus ``metrics``."""
    check_horizon(*horizon)
    cleaned = clean(raw, CleaningRules(history_start=history[0], history_end=history[1]))
    base = materialize(
        cleaned.groupBy("location_abbr", "year").agg(
            F.sum("data_value").alias("_sum"), F.count(F.lit(1)).alias("_n")
        )
    )
    series = base.groupBy("year").agg(
        (F.sum("_sum") / F.sum("_n")).alias("death_rate"), F.sum("_n").cast("bigint").alias("n_rows")
    )
    line = national.fit_table(series, 1, history)
    poly = national.fit_table(series, 2, history)
    linear_fc = national.forecast_rows(line, 1, horizon, z, history)
    poly_fc = national.forecast_rows(poly, 2, horizon, z, history)
    forest_metrics, forest_fc = national.forest_results(series, horizon, z, settings)
    states = base.where(F.col("location_abbr").isNotNull()).select(
        "location_abbr", "year", (F.col("_sum") / F.col("_n")).alias("rate"), F.col("_n").alias("n_rows")
    )
    group_fc = trends.line_forecasts(states, ["location_abbr"], "year", "rate", "n_rows", target,
                                     MIN_ROWS, MIN_PERIODS).orderBy("location_abbr")
    metrics = (national.metrics_row(line, "linear", 1)
               .unionByName(forest_metrics)
               .unionByName(national.metrics_row(poly, "poly2", 2)))
    forest_sorted = sort_bounded(forest_fc, "year")
    return {
        "series": sort_bounded(series.select("year", "death_rate"), "year"),
        "forecast_linear": linear_fc,
        "forecast_forest": forest_sorted,
        "forecast_poly": poly_fc,
        "group_forecast": group_fc,
        "comparison": national.comparison(series, linear_fc, poly_fc, forest_sorted),
        "metrics": metrics,
    }


def run_forecast_job(spark: SparkSession, data_path: str, out_dir: str, start: int = HORIZON[0],
                     end: int = HORIZON[1], fmt: str = "csv", z: float = Z,
                     target: int = TARGET_YEAR, history: tuple[int, int] = HISTORY,
                     line_breaks: bool = True) -> DataFrame:
    """Run the forecast job on raw lines at ``data_path``; return the evaluation summary.

    The forest is fitted once, so the written forecasts and the returned
    summary (read back from what was written) come from the same model.
    """
    check_horizon(start, end)
    raw = read_observations(spark, data_path, fmt, line_breaks=line_breaks)
    tables = forecast_tables(raw, (start, end), history, z, target)
    write_tables({k: v for k, v in tables.items() if k != "metrics"}, out_dir)
    metrics_path = write_metrics(tables["metrics"], os.path.join(out_dir, "metrics"))
    return read_metrics(spark, metrics_path)


def forecast_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The forecast job over the ``observations`` table of a data folder."""
    out = out_dir or scratch_dir(spark, "forecast")
    raw = observations(spark, data_dir)
    tables = forecast_tables(raw)
    write_tables({k: v for k, v in tables.items() if k != "metrics"}, out)
    return read_metrics(spark, write_metrics(tables["metrics"], os.path.join(out, "metrics")))


def csv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five forecast tables as header CSV folders; report what reads back."""
    out = out_dir or scratch_dir(spark, "csv")
    tables = forecast_tables(observations(spark, data_dir))
    paths = write_tables({k: tables[k] for k in FORECAST_TABLES}, out)
    return read_back_summary(spark, paths)


def metrics_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three models' evaluation summary as JSON lines and read it back."""
    out = out_dir or scratch_dir(spark, "metrics")
    tables = forecast_tables(observations(spark, data_dir))
    return read_metrics(spark, write_metrics(tables["metrics"], os.path.join(out, "metrics")))


def explore_tables(spark: SparkSession, raw: DataFrame, k: int = TOP_K, n: int = 5,
                   history: tuple[int, int] = HISTORY) -> dict[str, DataFrame]:
    """Profiles of the raw and clean table, and the three ranked sections.

    The sections share one aggregate per year, state and sex group, so they
    scan the input once.
    """
    cleaned = clean(raw, CleaningRules(history_start=history[0], history_end=history[1]))
    base = materialize(cleaned.groupBy("year", "location_abbr", "stratification1").agg(
        F.sum("data_value").alias("_sum"), F.count(F.lit(1)).alias("_n")))

    def means(key: str) -> DataFrame:
        return base.groupBy(key).agg((F.sum("_sum") / F.sum("_n")).alias("avg_rate"))

    series = means("year")
    yearly = series.select(
        F.lit("yearly").alias("section"),
        F.col("year").cast("string").alias("group_value"),
        "avg_rate",
        F.row_number().over(Window.orderBy("year")).cast("int").alias("rank"),
    )
    locations = top_k(means("location_abbr"), "avg_rate", ["location_abbr"], k)
    strata = rank_rows(means("stratification1"), "avg_rate", ["stratification1"])
    sections = (
        yearly.unionByName(
            locations.select(F.lit("location").alias("section"), F.col("location_abbr").alias("group_value"),
                             "avg_rate", "rank"))
        .unionByName(
            strata.select(F.lit("stratum").alias("section"), F.col("stratification1").alias("group_value"),
                          "avg_rate", "rank"))
    )
    return {
        "sections": sections,
        "schema_report": profiling.schema_report(spark, raw),
        "column_summary": profiling.column_summary(raw),
        "preview": profiling.preview(raw, cleaned, PREVIEW_COLUMNS, n),
        "missing_counts": profiling.missing_counts(cleaned),
    }


def explore_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The exploration job over a data folder; returns the ranked sections.

    The profiles (schema report, raw column summary, raw and clean previews,
    missing counts after cleaning) are written as header-CSV folders under
    ``out_dir``, a fresh folder under the checkpoint folder by default.
    """
    tables = explore_tables(spark, observations(spark, data_dir))
    out = out_dir or scratch_dir(spark, "explore")
    write_tables({k: v for k, v in tables.items() if k != "sections"}, out)
    return tables["sections"]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Trend forecasting and exploration jobs on Spark")
    sub = parser.add_subparsers(dest="job", required=True)
    fc = sub.add_parser("forecast", help="clean, fit, forecast and write all outputs")
    fc.add_argument("--data_path", required=True, help="observation lines (header CSV or Parquet)")
    fc.add_argument("--out_dir", default="outputs", help="folder for the written tables")
    fc.add_argument("--start", type=int, default=HORIZON[0], help="first forecast year (inclusive)")
    fc.add_argument("--end", type=int, default=HORIZON[1], help="last forecast year (inclusive)")
    fc.add_argument("--target", type=int, default=TARGET_YEAR, help="year of the per-state forecasts")
    ex = sub.add_parser("explore", help="profile, clean and rank")
    ex.add_argument("--data_path", required=True)
    ex.add_argument("--out_dir", default="eda")
    for job in (fc, ex):
        job.add_argument("--format", default="csv", choices=["csv", "parquet"])
        job.add_argument("--no_line_breaks", action="store_true",
                         help="the CSV files have no line breaks inside quotes, so several tasks may share a file")
        job.add_argument("--history_start", type=int, default=HISTORY[0], help="first year of data to use (inclusive)")
        job.add_argument("--history_end", type=int, default=HISTORY[1], help="last year of data to use (inclusive)")
    args = parser.parse_args(argv)
    history = (args.history_start, args.history_end)
    spark = SparkSession.builder.appName(f"trendcast-{args.job}").getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(args.out_dir, "_checkpoints"))
    if args.job == "forecast":
        run_forecast_job(spark, args.data_path, args.out_dir, args.start, args.end, args.format,
                         target=args.target, history=history, line_breaks=not args.no_line_breaks).show(truncate=False)
    else:
        raw = read_observations(spark, args.data_path, args.format, line_breaks=not args.no_line_breaks)
        tables = explore_tables(spark, raw, history=history)
        write_tables(tables, args.out_dir)
        tables["sections"].show(50, truncate=False)


if __name__ == "__main__":
    main()


# Reference SQL (DuckDB) for the exploration job's returned sections and for
# what the CSV sink reads back.
EXPLORE_JOB_SQL = f"""WITH {CLEAN_ROWS_CTE},
yearly AS (
  SELECT 'yearly' AS section, CAST(year AS VARCHAR) AS group_value, avg(data_value) AS avg_rate,
         CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS rank
  FROM clean GROUP BY year
),
locs AS (
  SELECT * FROM (
    SELECT 'location' AS section, location_abbr AS group_value, avg(data_value) AS avg_rate,
           CAST(row_number() OVER (ORDER BY avg(data_value) DESC, location_abbr ASC NULLS FIRST) AS INTEGER) AS rank
    FROM clean GROUP BY location_abbr) WHERE rank <= {TOP_K}
),
strata AS (
  SELECT 'stratum' AS section, stratification1 AS group_value, avg(data_value) AS avg_rate,
         CAST(row_number() OVER (ORDER BY avg(data_value) DESC, stratification1 ASC NULLS FIRST) AS INTEGER) AS rank
  FROM clean GROUP BY stratification1
)
SELECT * FROM yearly UNION ALL SELECT * FROM locs UNION ALL SELECT * FROM strata"""

CSV_SINK_SQL = f"""WITH {YEARLY_CTE},
s AS (
  SELECT location_abbr, year, avg(data_value) AS rate, count(*) AS n FROM clean
  WHERE location_abbr IS NOT NULL GROUP BY location_abbr, year
),
g AS (SELECT location_abbr FROM s GROUP BY location_abbr HAVING sum(n) >= 3 AND count(*) >= 2)
SELECT 'series' AS "table", count(*) AS n_rows, ['year', 'death_rate'] AS columns FROM yearly
UNION ALL SELECT 'forecast_linear', CAST(10 AS BIGINT), ['year', 'pred', 'lower', 'upper']
UNION ALL SELECT 'forecast_forest', CAST(10 AS BIGINT), ['year', 'pred', 'lower', 'upper']
UNION ALL SELECT 'forecast_poly', CAST(10 AS BIGINT), ['year', 'pred', 'lower', 'upper']
UNION ALL SELECT 'group_forecast', count(*), ['location_abbr', 'year', 'predicted_rate'] FROM g"""
