"""A current-value table keyed by cell, updated by upserts of release lines.

The table keeps one row per release and cell: the cell's latest line in that
release and its number of lines. Readers merge these rows: per cell the latest
line wins (ties at one time go to the greatest value text, NULL lowest) and
line counts add up. So releases can arrive in any order, and an upsert writes
only the releases that are new or changed (see ``release_ledger``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.operators.revisions import current_values, merge_current
from trendcast.sources.checkpoints import materialize
from trendcast.sources.release_ledger import (
    ENTRY,
    changed_releases,
    latest_loads,
    next_load,
    read_or_empty,
    release_contents,
)

CURRENT_SCHEMA = (
    "location_id bigint, year int, topic_id string, stratification1 string, stratification2 string, "
    "data_value_type string, data_value string, value double, release_id bigint, published_at timestamp, "
    "n_lines bigint"
)


def _entries(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_or_empty(spark, os.path.join(table_dir, "merged"), ENTRY)


def read_current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per cell with its latest value over all loaded releases."""
    loads = latest_loads(_entries(spark, table_dir)).select("release_id", "load")
    rows = read_or_empty(spark, os.path.join(table_dir, "cells"), f"{CURRENT_SCHEMA}, load string")
    rows = rows.join(loads, ["release_id", "load"], "left_semi").drop("load")
    return merge_current(rows, spark.createDataFrame([], CURRENT_SCHEMA))


def upsert_current(spark: SparkSession, table_dir: str, lines: DataFrame) -> DataFrame:
    """Store the releases of ``lines`` that are new or changed; return the table after the upsert.

    ``lines`` must hold all lines of each release in it.
    """
    entries = _entries(spark, table_dir)
    pending = materialize(changed_releases(release_contents(lines), latest_loads(entries)))
    if not pending.isEmpty():
        number, load = next_load(entries)
        new_lines = lines.join(pending.select("release_id"), "release_id", "left_semi")
        (current_values(new_lines, per_release=True).withColumn("load", F.lit(load)).hint("rebalance", "release_id")
         .write.mode("append").partitionBy("release_id").parquet(os.path.join(table_dir, "cells")))
        (pending.select("release_id", "n_lines", "content", F.lit(number).cast("bigint").alias("load_number"), F.lit(load).alias("load"))
         .coalesce(1).write.mode("append").parquet(os.path.join(table_dir, "merged")))
    return read_current_table(spark, table_dir)
