"""Forecast bands as wide as past forecasts missed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendcast.sources.checkpoints import written

#: Approximate ranks are within this share of the rows.
RANK_ERROR = 1e-4


def rolling_forecasts(series: DataFrame, keys: Sequence[str], period: str, y: str, origins: tuple[int, int],
                      window: int, min_periods: int) -> DataFrame:
    """Lines through the last years of each series, one per origin year, next to the values they are to meet.

    A line of origin c goes through the values of the years from ``c - window`` to
    c and needs ``min_periods`` of them. One row per line and later year of the
    series (``year``, ``observed`` and ``pred``), and one per line with NULL for
    both years and values, which carries the line itself: ``mean_x``, ``mean_y``
    and ``slope``. Rows are repeated for the few origins that they serve, so all
    lines are fitted in one pass.
    """
    first, last = origins
    origin = F.explode(F.sequence(F.greatest(F.lit(first), F.least(F.col(period) - window, F.lit(first))), F.lit(last)))
    # A fixed number of parts: by their size before rows are repeated, far too many would be joined into one.
    parts = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = series.repartition(parts, *keys).select(*keys, F.col(period).alias("year"), F.col(y).alias("observed"), origin.alias("origin"))
    rows = rows.where(F.col("year") >= F.col("origin") - window)
    line = Window.partitionBy(*keys, "origin")
    train = F.col("year") <= F.col("origin")
    x, v = F.when(train, F.col("year").cast("double")), F.when(train, F.col("observed"))
    fitted = rows.withColumns({
        "n_train": F.count(x).over(line), "mean_x": F.avg(x).over(line), "mean_y": F.avg(v).over(line),
        "slope": F.regr_slope(v, x).over(line), "_last": F.max(x).over(line),
    }).where(F.col("n_train") >= min_periods)
    lines = fitted.where(F.col("year") == F.col("_last")).withColumns(
        {"year": F.lit(None).cast("int"), "observed": F.lit(None).cast("double")})
    both = lines.unionByName(fitted.where(F.col("year") > F.col("origin")))
    return both.select(*keys, "origin", "year", "observed", "mean_x", "mean_y", "slope",
                       (F.col("mean_y") + F.col("slope") * (F.col("year") - F.col("mean_x"))).alias("pred"))


def covering_widths(errors: DataFrame, keys: Sequence[str], error: str, percent: int = 95) -> DataFrame:
    """Per group the smallest error that at least ``percent`` of its errors don't exceed, and their number.

    Exact for groups of any size: an approximate quantile leaves a narrow range
    of candidates, and only these are put in order.
    """
    around = [percent / 100 - 3 * RANK_ERROR, min(percent / 100 + 3 * RANK_ERROR, 1.0)]
    ranges = errors.groupBy(*keys).agg(F.count(error).alias("n_errors"),
                                       F.percentile_approx(error, around, int(1 / RANK_ERROR)).alias("_range"))
    # One row per group.
    placed = errors.join(F.broadcast(ranges), list(keys)).where(F.col(error) <= F.col("_range")[1])
    below = F.col(error) < F.col("_range")[0]
    counts = placed.groupBy(*keys, "n_errors", F.when(~below, F.col(error)).alias("width")).agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("width")))
    enough = counts.withColumn("_upto", upto).where(F.col("width").isNotNull() & (100 * F.col("_upto") >= percent * F.col("n_errors")))
    return enough.groupBy(*keys, "n_errors").agg(F.min("width").alias("width")).select(*keys, "width", "n_errors")


def calibrated_forecasts(series: DataFrame, keys: Sequence[str], pool: Sequence[str], period: str, y: str,
                         origins: tuple[int, int], horizon: tuple[int, int], window: int = 10, min_periods: int = 5,
                         percent: int = 95) -> tuple[DataFrame, DataFrame]:
    """Forecasts made in the last origin year with bands, and the widths of these.

    The band of a year is as wide as the errors of all series that share the
    ``pool`` columns, made equally many years ahead from earlier origins.
    """
    lines = written(rolling_forecasts(series, keys, period, y, origins, window, min_periods))
    misses = lines.where(F.col("year").isNotNull() & (F.col("origin") < origins[1])).select(
        *pool, (F.col("year") - F.col("origin")).alias("lead"), F.abs(F.col("observed") - F.col("pred")).alias("error"))
    widths = written(covering_widths(misses, [*pool, "lead"], "error", percent))
    years = F.explode(F.sequence(F.lit(horizon[0]).cast("bigint"), F.lit(horizon[1]).cast("bigint")))
    ahead = lines.where(F.col("year").isNull() & (F.col("origin") == origins[1])).withColumn("year", years).withColumns({
        "lead": (F.col("year") - F.col("origin")).cast("int"),
        "pred": F.col("mean_y") + F.col("slope") * (F.col("year") - F.col("mean_x")),
    })
    banded = ahead.join(widths, [*pool, "lead"], "left").select(
        *keys, "year", "pred", (F.col("pred") - F.col("width")).alias("lower"), (F.col("pred") + F.col("width")).alias("upper"),
        F.coalesce("n_errors", F.lit(0)).cast("bigint").alias("n_errors"))
    return banded, widths
