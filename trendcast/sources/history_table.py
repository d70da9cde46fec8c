"""A written table of value versions that can be read as of any date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trendcast.operators.history import current_at

HISTORY_SCHEMA = (
    "location_id bigint, year int, topic_id string, stratification1 string, stratification2 string, "
    "data_value_type string, version bigint, data_value string, valid_from timestamp, valid_to timestamp"
)


def write_history(versions: DataFrame, table_dir: str) -> None:
    """Write the versions as a new table, one folder per data year, so that readers of some years skip the others."""
    versions.hint("rebalance", "year").write.partitionBy("year").parquet(table_dir)


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """All versions of a written table."""
    names = [c.split()[0] for c in HISTORY_SCHEMA.split(", ")]
    return spark.read.schema(HISTORY_SCHEMA).parquet(table_dir).select(*names)


def read_as_of(spark: SparkSession, table_dir: str, at: dt.datetime) -> DataFrame:
    """The current value of every cell at a past time (see ``history.current_at``)."""
    return current_at(read_history(spark, table_dir), at)
