"""Every version of each reported value, with the time span in which it was current.

A cell's text at a publication time is the greatest data_value text of its
lines then, NULL lowest. A version starts where that text differs from the one
at the cell's previous publication time, and lasts until the next version
starts. So lines sent again unchanged add no version, a cell's spans have
neither gaps nor overlaps, and the order of lines doesn't matter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendcast.operators.revisions import CELL, clean_value, deal_lines, with_cells


def value_versions(lines: DataFrame) -> DataFrame:
    """One row per version: the cell, ``version``, ``data_value``, ``valid_from`` and ``valid_to``.

    Lines are dealt by cell and put in order once, for all steps. The number of
    parts grows with the lines, so a task sorts about as many however large the
    files are. ``valid_to`` is NULL for the version that is current now.
    """
    dealt = deal_lines(with_cells(lines).select(*CELL, "published_at", "data_value"), lines.count(), *CELL)
    by_text = Window.partitionBy(*CELL).orderBy("published_at", "data_value")
    # The next line's time is in a struct to tell a NULL time from the end of the cell.
    after = F.lead(F.struct("published_at")).over(by_text)
    texts = dealt.withColumn("_more", after.eqNullSafe(F.struct("published_at"))).where(~F.col("_more"))
    by_time = Window.partitionBy(*CELL).orderBy("published_at")
    starts = texts.withColumns({
        "_first": F.row_number().over(by_time) == 1,
        "_same": F.lag("data_value").over(by_time).eqNullSafe(F.col("data_value")),
    }).where(F.col("_first") | ~F.col("_same"))
    return starts.select(
        *CELL,
        F.row_number().over(by_time).cast("bigint").alias("version"),
        "data_value",
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(by_time).alias("valid_to"),
    )


def current_at(versions: DataFrame, at: dt.datetime | Column) -> DataFrame:
    """The values that were current at a time, lines published at that time included.

    One row per cell: its columns, ``data_value``, its clean reading ``value``
    and ``valid_from``. A ``datetime`` without a time zone is UTC.
    """
    if isinstance(at, dt.datetime):
        at = utc_instant(at)
    known = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return known.select(*CELL, "data_value", clean_value("data_value").alias("value"), "valid_from")


def utc_instant(at: dt.datetime) -> Column:
    """A moment as a timestamp that doesn't depend on the session's time zone."""
    aware = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((aware - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)))


def replay_forecasts(versions: DataFrame, keys: Sequence[str], cutoffs: Sequence[int], start: int, end: int) -> DataFrame:
    """Trend lines as they would have been drawn at past cutoffs, next to the values known today.

    A cutoff is 1 January (UTC) of a year c. Its known series holds, per
    ``keys`` and year from ``start`` to c - 1, the mean of the values current
    just before it. One row per cutoff, group and year from c to ``end`` that
    has values today: ``n_known`` (years in the known series), ``pred`` (NULL
    with fewer than two), ``observed`` and ``error``.

    The versions are read once: each is averaged under every cutoff at which
    it was current, as conditional aggregates of one grouping by year.
    """
    rows = versions.where(F.col("year").between(start, end)).withColumn("_value", clean_value("data_value"))
    means = []
    for c in cutoffs:
        before = utc_instant(dt.datetime(c, 1, 1))
        current = (F.col("valid_from") < before) & (F.col("valid_to").isNull() | (F.col("valid_to") >= before))
        means.append(F.avg(F.when(current & (F.col("year") < c), F.col("_value"))).alias(f"_known{c}"))
    series = rows.groupBy(*keys, "year").agg(
        F.avg(F.when(F.col("valid_to").isNull(), F.col("_value"))).alias("observed"), *means)
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("cutoff_year"), F.col(f"_known{c}").alias("known")) for c in cutoffs)))
    # From here on there is one row per group, year and cutoff.
    points = series.select(*keys, "year", "observed", each.alias("_at")).select(*keys, "year", "observed", "_at.*")
    group = Window.partitionBy(*keys, "cutoff_year")
    x, y = F.when(F.col("known").isNotNull(), F.col("year").cast("double")), F.col("known")
    fitted = points.withColumns({
        "n_known": F.count("known").over(group),
        "pred": F.avg(y).over(group) + F.regr_slope(y, x).over(group) * (F.col("year") - F.avg(x).over(group)),
    })
    return fitted.where((F.col("year") >= F.col("cutoff_year")) & F.col("observed").isNotNull()).select(
        "cutoff_year", *keys, "year", "n_known", F.when(F.col("n_known") >= 2, F.col("pred")).alias("pred"), "observed",
        F.when(F.col("n_known") >= 2, F.col("pred") - F.col("observed")).alias("error"))
