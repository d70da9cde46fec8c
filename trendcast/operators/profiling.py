"""Profiling: schema report, per-column summary, missing counts, preview.

Each profile is one global aggregate over the table (partial aggregation on
every partition, one small final merge), turned into rows afterwards. The
summary works on any column type: numeric statistics only for numeric
columns, minimum and maximum as text for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendcast.functions.parsing import is_missing, utc_time

_NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, SQL type, nullable."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "position int, name string, type string, nullable boolean"
    )


def as_text(c: Column, data_type: T.DataType) -> Column:
    """A value in its standard SQL text form; timestamps shown in UTC."""
    if isinstance(data_type, T.TimestampType):
        return utc_time(c).cast("string")
    return c.cast("string")


def column_summary(df: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum per column.

    count is the number of non-null values. mean and stddev are given for
    numeric columns only (NULL below two values for stddev; NaN when a NaN is
    present). min and max are over non-null values, shown as text; strings
    compare by code point.
    """
    stats = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        numeric = isinstance(f.dataType, _NUMERIC)
        stats.extend(
            [
                F.count(c).alias(f"c{i}"),
                (F.avg(c) if numeric else F.lit(None).cast("double")).alias(f"m{i}"),
                (F.stddev_samp(c) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
                F.min(c).alias(f"lo{i}"),
                F.max(c).alias(f"hi{i}"),
            ]
        )
    wide = df.agg(*stats)
    entries = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.col(f"c{i}").cast("bigint").alias("count"),
            F.col(f"m{i}").cast("double").alias("mean"),
            F.col(f"s{i}").cast("double").alias("stddev"),
            as_text(F.col(f"lo{i}"), f.dataType).alias("min"),
            as_text(F.col(f"hi{i}"), f.dataType).alias("max"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.inline(F.array(*entries)))


def missing_counts(df: DataFrame) -> DataFrame:
    """One row: per column, the rows whose value is NULL (or NaN for floats)."""
    return df.agg(
        *[
            F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).cast("bigint").alias(f.name)
            for f in df.schema.fields
        ]
    )


def preview(raw: DataFrame, cleaned: DataFrame, columns: list[str], n: int = 5,
            text_columns: tuple[str, ...] = ("year", "data_value")) -> DataFrame:
    """Up to ``n`` raw lines and ``n`` clean rows, tagged by stage.

    Columns in ``text_columns`` are shown as text so both stages share one
    schema; listed columns the input lacks are left out.
    """
    columns = [c for c in columns if c in raw.columns and c in cleaned.columns]

    def shape(df: DataFrame, stage: str) -> DataFrame:
        cols = [F.lit(stage).alias("stage")]
        for c in columns:
            cols.append(F.col(c).cast("string").alias(c) if c in text_columns else F.col(c))
        return df.limit(n).select(*cols)

    return shape(raw, "raw").unionByName(shape(cleaned, "clean"))
