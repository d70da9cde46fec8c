"""Defaults and loaders shared by the named queries.

Every named query takes ``(spark, data_dir)``: the folder holding the Parquet
tables (``observations``, ``releases``, ``scenarios``, ``locations``,
``states``). Defaults follow the forecast job: history 2010-2020, horizon
2021-2030, group target 2030, band multiplier 1.96.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.operators.aggregates import period_means
from trendcast.operators.cleaning import DEFAULT_RULES, CleaningRules, clean
from trendcast.sources.observations import read_table

HISTORY = (2010, 2020)
HORIZON = (2021, 2030)
TARGET_YEAR = 2030
Z = 1.96
MIN_ROWS = 3
MIN_PERIODS = 2
TOP_K = 10
BACKTEST_TRAIN = (2010, 2017)
BACKTEST_TEST = (2018, 2020)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw observation lines."""
    return read_table(spark, data_dir, "observations")


def clean_rows(spark: SparkSession, data_dir: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean observation rows under ``rules`` (default window 2010-2020)."""
    return clean(observations(spark, data_dir), rules)


def national_series(clean_df: DataFrame) -> DataFrame:
    """The yearly mean of all clean rows: ``year``, ``death_rate``, ``n_rows``."""
    return period_means(clean_df, "year", "data_value", mean="death_rate")


def check_horizon(start: int, end: int) -> None:
    """Refuse a horizon that would count down."""
    if start > end:
        raise ValueError(f"horizon start {start} is after its end {end}")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for written outputs under the session's checkpoint folder.

    The checkpoint folder is the shared location a cluster names in
    ``spark.checkpoint.dir``; outputs placed there survive executor loss.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("set spark.checkpoint.dir or pass an output folder")
    return os.path.join(base, f"trendcast-{name}-{uuid.uuid4().hex}")


def null_double() -> "F.Column":
    return F.lit(None).cast("double")


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their names. The CTEs below restate the cleaning rules: outer white space
# stripped, plain decimals only (plus NaN and Infinity for rates), the year
# truncated toward zero, window 2010-2020, finite rates only.
_WHITESPACE_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_DECIMAL_SQL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_SPECIAL_SQL = r"'[+-]?(?i:nan|inf|infinity)'"

OBSERVATION_COLUMNS = (
    "year", "location_abbr", "location_desc", "geographic_level", "data_source", "topic_class", "topic",
    "data_value", "data_value_unit", "data_value_type", "data_value_footnote_symbol", "data_value_footnote",
    "stratification_category1", "stratification1", "stratification_category2", "stratification2", "topic_id",
    "location_id", "y_lat", "x_lon", "release_id", "published_at",
)

TYPED_LINES_CTE = f"""
stripped AS (
  SELECT *, trim(year, {_WHITESPACE_SQL}) AS _ys, trim(data_value, {_WHITESPACE_SQL}) AS _vs
  FROM observations
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(_ys, {_DECIMAL_SQL})
         THEN TRY_CAST(trunc(TRY_CAST(_ys AS DOUBLE)) AS INTEGER) END AS _year,
    CASE WHEN regexp_full_match(_vs, {_DECIMAL_SQL}) OR regexp_full_match(_vs, {_SPECIAL_SQL})
         THEN TRY_CAST(_vs AS DOUBLE) END AS _value
  FROM stripped
),
labelled AS (
  SELECT *,
    CASE WHEN _year IS NULL THEN 'bad_year'
         WHEN _year NOT BETWEEN 2010 AND 2020 THEN 'out_of_window'
         WHEN _value IS NULL THEN 'missing_value'
         WHEN NOT isfinite(_value) THEN 'not_finite' END AS _reason
  FROM typed
)"""

CLEAN_ROWS_CTE = TYPED_LINES_CTE + """,
clean AS (
  SELECT _year AS year, location_abbr, location_desc, geographic_level, data_source, topic_class, topic,
         _value AS data_value, data_value_unit, data_value_type, data_value_footnote_symbol,
         data_value_footnote, stratification_category1, stratification1, stratification_category2,
         stratification2, topic_id, location_id, y_lat, x_lon, release_id, published_at
  FROM labelled WHERE _reason IS NULL
)"""

YEARLY_CTE = CLEAN_ROWS_CTE + """,
yearly AS (
  SELECT year, avg(data_value) AS death_rate, count(*) AS n_rows FROM clean GROUP BY year
)"""
