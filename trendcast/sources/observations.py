"""Readers for observation lines and the tables around them.

Observation lines arrive exactly as sent: every descriptive column is text,
ids are bigint, coordinates double, and each line carries the release it came
in. Parquet is the preferred format (vectorised, with filter pushdown and
column pruning); header CSV is read with an explicit schema so no inference
scan is needed, or with inference when no schema is given.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("location_abbr", T.StringType()),
        T.StructField("location_desc", T.StringType()),
        T.StructField("geographic_level", T.StringType()),
        T.StructField("data_source", T.StringType()),
        T.StructField("topic_class", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("data_value", T.StringType()),
        T.StructField("data_value_unit", T.StringType()),
        T.StructField("data_value_type", T.StringType()),
        T.StructField("data_value_footnote_symbol", T.StringType()),
        T.StructField("data_value_footnote", T.StringType()),
        T.StructField("stratification_category1", T.StringType()),
        T.StructField("stratification1", T.StringType()),
        T.StructField("stratification_category2", T.StringType()),
        T.StructField("stratification2", T.StringType()),
        T.StructField("topic_id", T.StringType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("y_lat", T.DoubleType()),
        T.StructField("x_lon", T.DoubleType()),
        T.StructField("release_id", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

# Options under which header CSV keeps any text intact: quoted fields may hold
# commas, quotes and line breaks; blanks are not trimmed; NaN stays NaN.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def snake_case(name: str) -> str:
    """A header name in lower snake case: ``LocationAbbr`` -> ``location_abbr``.

    Release files name columns in CamelCase (``Year``, ``LocationAbbr``,
    ``Data_Value``, ``TopicID``); the library's columns are their snake-case
    forms.
    """
    spaced = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name.strip())
    return re.sub(r"[\s_]+", "_", spaced).lower()


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its snake-case form."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def read_observations(spark: SparkSession, path: str, fmt: str = "parquet",
                      schema: T.StructType | None = None, line_breaks: bool = True) -> DataFrame:
    """Read raw observation lines from Parquet or header CSV (``line_breaks``: see :func:`read_csv`).

    CSV without a schema is read as text, columns named by the header in
    snake case: no inference scan is needed, and cleaning reads the period
    and measure text leniently anyway.
    """
    if fmt == "parquet":
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    if fmt == "csv":
        df = read_csv(spark, path, schema, infer=False, line_breaks=line_breaks)
        return df if schema is not None else normalize_columns(df)
    raise ValueError(f"unsupported format {fmt!r}")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             infer: bool = True, line_breaks: bool = True) -> DataFrame:
    """Read header CSV files.

    With a schema, columns are typed as given, and a file whose header names
    them in another order is an error. Without one, types are
    inferred from the values (one malformed value makes its column text), or
    every column is read as text when ``infer`` is off.

    A file with line breaks inside quotes cannot be split, so each file is one
    task. Turn ``line_breaks`` off for files without any: large ones are then
    read by many tasks.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", line_breaks)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000, compression: str = "none") -> None:
    """Write header CSV files of bounded size into a folder, replacing what was there.

    With ``compression`` (``gzip``, say) they take a fraction of the space; the readers here read them as they are.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("compression", compression).option("maxRecordsPerFile", rows_per_file).csv(path)
