"""Sinks: header CSV folders for result tables, JSON lines for metrics.

Each table is written as a folder of part files by all tasks in parallel
(per-group output can be large), replacing what was there before. Read-back
helpers return what a consumer of the folder would see.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.sources.observations import CSV_OPTIONS

METRICS_SCHEMA = "model string, rmse double, r2 double, intercept double, coefficients array<double>"


def write_tables(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each table as a header CSV folder under ``out_dir``; return the paths."""
    paths = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
        paths[name] = path
    return paths


def read_back_summary(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Per written table: its name, row count and header column names."""
    parts = []
    for name, path in paths.items():
        back = spark.read.options(**CSV_OPTIONS).csv(path)
        parts.append(
            back.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table"),
                "n_rows",
                F.array(*[F.lit(c) for c in back.columns]).alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_metrics(metrics: DataFrame, path: str) -> str:
    """Write evaluation records as JSON lines, replacing earlier output.

    NULL fields are written as JSON nulls so they read back as NULL.
    """
    metrics.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Evaluation records read back from JSON lines."""
    return spark.read.schema(METRICS_SCHEMA).json(path)
