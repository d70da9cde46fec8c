"""Series without gaps, for models that need a value in every period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_series(values: DataFrame, keys: Sequence[str], period: str, value: str, start: int, end: int) -> DataFrame:
    """Each series with a ``value`` for every period from ``start`` to ``end``.

    ``values`` holds at most one row per ``keys`` and period; NULL values count
    as missing, and series without any other give no rows. ``source`` tells
    where a value comes from: ``reported``; ``interpolated`` on the straight
    line between the nearest reported periods; or ``carried`` from the only
    nearest one, before the first and after the last. ``gap`` is the distance to
    the nearest reported period.
    """
    known = values.where(F.col(period).between(start, end) & F.col(value).isNotNull()).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(period).alias("at"), F.col(value).alias("v")))).alias("_known"))
    years = known.withColumn(period, F.explode(F.sequence(F.lit(start), F.lit(end))))
    at = F.col(period)
    sides = years.withColumns({
        "_before": F.get(F.reverse(F.filter("_known", lambda k: k["at"] <= at)), F.lit(0)),
        "_after": F.get(F.filter("_known", lambda k: k["at"] >= at), F.lit(0)),
    })
    since, until = at - F.col("_before.at"), F.col("_after.at") - at
    slope = (F.col("_after.v") - F.col("_before.v")) / (F.col("_after.at") - F.col("_before.at"))
    both = F.col("_before").isNotNull() & F.col("_after").isNotNull()
    return sides.select(
        *keys, period,
        F.when(since == 0, F.col("_before.v")).when(both, F.col("_before.v") + slope * since)
        .otherwise(F.coalesce("_before.v", "_after.v")).alias(value),
        F.when(since == 0, "reported").when(both, "interpolated").otherwise("carried").alias("source"),
        F.least(since, until).cast("int").alias("gap"))
