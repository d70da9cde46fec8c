"""Cleaning, quarantine and profiles of the observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendcast.operators import profiling
from trendcast.operators.cleaning import rejected
from trendcast.plans.common import (
    CLEAN_ROWS_CTE,
    OBSERVATION_COLUMNS,
    TYPED_LINES_CTE,
    clean_rows,
    observations,
)

PREVIEW_COLUMNS = ["year", "location_abbr", "stratification1", "data_value", "release_id"]


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed observation rows inside 2010-2020 with a usable, finite rate."""
    return clean_rows(spark, data_dir)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line cleaning drops, with its raw text and first failing reason."""
    return rejected(observations(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the raw table with SQL type names and nullability."""
    return profiling.schema_report(spark, observations(spark, data_dir))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each raw column."""
    return profiling.column_summary(observations(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL (or NaN) counts per column after cleaning."""
    return profiling.missing_counts(clean_rows(spark, data_dir))


def raw_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL (or NaN) counts per column of the raw table."""
    return profiling.missing_counts(observations(spark, data_dir))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A few raw lines and clean rows, tagged by stage."""
    return profiling.preview(observations(spark, data_dir), clean_rows(spark, data_dir),
                             PREVIEW_COLUMNS, n)


# Reference SQL (DuckDB) for the queries above.
CLEAN_OBSERVATIONS_SQL = f"WITH {CLEAN_ROWS_CTE} SELECT * FROM clean"

REJECTED_ROWS_SQL = f"""WITH {TYPED_LINES_CTE}
SELECT release_id, published_at, location_id, location_abbr, year, data_value, _reason AS reason
FROM labelled WHERE _reason IS NOT NULL"""

SCHEMA_REPORT_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS name,
       CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BIGINT' THEN 'bigint'
            WHEN data_type = 'DOUBLE' THEN 'double' WHEN data_type = 'INTEGER' THEN 'int'
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(data_type) END AS type,
       true AS nullable
FROM information_schema.columns WHERE table_name = 'observations'"""

_NUMERIC_COLUMNS = ("location_id", "y_lat", "x_lon", "release_id")
_DOUBLE_COLUMNS = ("y_lat", "x_lon")


def _summary_select(c: str) -> str:
    if c == "published_at":
        def text(e: str) -> str:
            t = f"timezone('UTC', {e}({c}))"
            frac = f"microsecond({t}) % 1000000"
            return (f"strftime({t}, '%Y-%m-%d %H:%M:%S') || CASE WHEN {frac} = 0 THEN '' "
                    f"ELSE '.' || rtrim(lpad(CAST({frac} AS VARCHAR), 6, '0'), '0') END")
        lo, hi = text("min"), text("max")
    else:
        lo, hi = f"CAST(min({c}) AS VARCHAR)", f"CAST(max({c}) AS VARCHAR)"
    if c in _NUMERIC_COLUMNS:
        mean, sd = f"avg({c})", f"stddev_samp({c})"
    else:
        mean = sd = "CAST(NULL AS DOUBLE)"
    return (f"SELECT '{c}' AS \"column\", count({c}) AS count, {mean} AS mean, {sd} AS stddev, "
            f"{lo} AS min, {hi} AS max FROM observations")


COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(_summary_select(c) for c in OBSERVATION_COLUMNS)


def _missing_sql(source: str) -> str:
    parts = []
    for c in OBSERVATION_COLUMNS:
        test = f"{c} IS NULL OR isnan({c})" if c in _DOUBLE_COLUMNS or (source == "clean" and c == "data_value") \
            else f"{c} IS NULL"
        parts.append(f"CAST(count_if({test}) AS BIGINT) AS {c}")
    return ", ".join(parts)


MISSING_COUNTS_SQL = f"WITH {CLEAN_ROWS_CTE} SELECT {_missing_sql('clean')} FROM clean"
RAW_MISSING_COUNTS_SQL = f"SELECT {_missing_sql('observations')} FROM observations"
