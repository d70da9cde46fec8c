"""Revisions and repeats: current values per cell, changed cells, resent lines.

A cell is one reported figure: (place, data year, topic, sex group, age
group, rate type). Releases may re-send a cell with a changed value (a
revision) or send a line twice. The current value of a cell is the one in its
latest line; at one publication time the greatest value text wins, NULL
lowest. All of this is expressed as aggregations with partial aggregation, so
no cell and no release is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendcast.functions.parsing import is_finite, parse_period, parse_rate

CELL = (
    "location_id",
    "year",
    "topic_id",
    "stratification1",
    "stratification2",
    "data_value_type",
)
#: Lines that one task is to put in order.
PART_LINES = 2_000_000


def with_cells(df: DataFrame, period: str = "year") -> DataFrame:
    """Lines with their data year read as an int and a complete cell key."""
    typed = df.withColumn(period, parse_period(F.col(period)))
    cond = F.lit(True)
    for c in CELL:
        cond = cond & F.col(c).isNotNull()
    return typed.where(cond)


def clean_value(text_col: str) -> "F.Column":
    """The clean reading of a value: NULL when missing or not finite."""
    v = parse_rate(F.col(text_col))
    return F.when(is_finite(v), v)


def latest_struct() -> "F.Column":
    """Ordering of a cell's lines: latest time first, then greatest text."""
    return F.struct(
        F.col("published_at").alias("published_at"),
        F.col("data_value").alias("data_value"),
        F.col("release_id").alias("release_id"),
    )


def current_values(df: DataFrame, per_release: bool = False) -> DataFrame:
    """One row per cell (and release) holding its latest reported value and line count."""
    cells = with_cells(df)
    agg = cells.groupBy(*CELL, *([F.col("release_id").alias("_release")] if per_release else [])).agg(
        F.max(latest_struct()).alias("_latest"), F.count(F.lit(1)).alias("n_lines")
    )
    return agg.select(
        *CELL,
        F.col("_latest.data_value").alias("data_value"),
        clean_value("_latest.data_value").alias("value"),
        F.col("_latest.release_id").alias("release_id"),
        F.col("_latest.published_at").alias("published_at"),
        "n_lines",
    )


def merge_current(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two current tables cell by cell.

    A newer line replaces an older one, never the reverse, and line counts
    add up. Merging is associative and commutative, so releases may be merged
    in any grouping.
    """
    both = current.unionByName(updates)
    agg = both.groupBy(*CELL).agg(
        F.max(latest_struct()).alias("_latest"), F.sum("n_lines").alias("n_lines")
    )
    return agg.select(
        *CELL,
        F.col("_latest.data_value").alias("data_value"),
        clean_value("_latest.data_value").alias("value"),
        F.col("_latest.release_id").alias("release_id"),
        F.col("_latest.published_at").alias("published_at"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
    )


def revision_changes(df: DataFrame) -> DataFrame:
    """Cells whose lines hold two or more distinct value texts.

    Distinct texts are counted by grouping first on (cell, text), with NULL
    counting as a text; the first value is that of the earliest line (ties
    take the smallest text, NULL first) and the latest value that of the line
    :func:`current_values` keeps.
    """
    cells = with_cells(df)
    per_text = cells.groupBy(*CELL, "data_value").agg(
        F.min("published_at").alias("_first_at"), F.max("published_at").alias("_last_at")
    )
    agg = per_text.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min(F.struct(F.col("_first_at").alias("t"), F.col("data_value").alias("v"))).alias("_first"),
        F.max(F.struct(F.col("_last_at").alias("t"), F.col("data_value").alias("v"))).alias("_last"),
    )
    return agg.where(F.col("n_values") >= 2).select(
        *CELL,
        F.col("_first.v").alias("first_value"),
        F.col("_first.t").alias("first_published_at"),
        F.col("_last.v").alias("latest_value"),
        F.col("_last.t").alias("latest_published_at"),
        "n_values",
    )


def deal_lines(lines: DataFrame, n_lines: int, *keys: str) -> DataFrame:
    """Lines dealt by ``keys`` into parts of about ``PART_LINES`` lines, however many there are."""
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(max(parts, n_lines // PART_LINES + 1), *keys)


def text_digest(columns: Sequence[str]) -> "F.Column":
    """SHA-256 of text columns with their lengths before them, so that only equal texts in equal places agree."""
    lengths = [F.coalesce(F.octet_length(F.col(c)), F.lit(-1)).cast("string") for c in columns]
    texts = F.concat_ws("", F.concat_ws(",", *lengths), F.lit(";"), *map(F.col, columns))
    return F.unhex(F.sha2(texts.cast("binary"), 256))


def duplicate_lines(df: DataFrame, release: str = "release_id") -> DataFrame:
    """Per release holding repeats: all lines, distinct lines and the extra ones.

    Lines are identical when every column is equal, NULL equal to NULL. The
    text columns, most of a line, are compared by their SHA-256 digest. Lines
    are dealt by what is compared, which spreads even a huge release over many
    tasks, and the first of each set of identical lines is counted as distinct.
    """
    texts = [c for c, kind in df.dtypes if kind == "string"]
    others = [c for c, kind in df.dtypes if kind != "string" and c != release]
    lines = df.select(text_digest(texts).alias("_texts"), release, *others)
    copies = Window.partitionBy(*lines.columns).orderBy(release)
    # Dealing by whole numbers and texts is enough for the window, which would deal anew by fractions.
    whole = [c for c, kind in lines.dtypes if kind not in ("float", "double")]
    marked = deal_lines(lines, df.count(), *whole).select(release, (F.row_number().over(copies) == 1).alias("_first"))
    per_release = marked.groupBy(release).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("_first").alias("n_distinct"),
    )
    return per_release.where(F.col("n_lines") > F.col("n_distinct")).select(
        release, "n_lines", "n_distinct", (F.col("n_lines") - F.col("n_distinct")).alias("n_extra")
    )
