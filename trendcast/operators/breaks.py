"""The year in which a trend turned: least-squares lines with one bend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sums of squared residuals this close to the smallest count as equal; the earliest year is taken.
TIE = 1e-6


def trend_breaks(series: DataFrame, keys: Sequence[str], period: str, y: str, min_periods: int = 5) -> DataFrame:
    """Per series, the best year for a bend, the slopes on both sides, and the errors with and without it.

    ``series`` holds one row per ``keys`` and period, a few dozen periods at
    most. A bend may lie at any period with two before and two after it.
    Series with fewer than ``min_periods`` periods give no row.

    With p and q the years before and after the bend (0 on the other side),
    the broken line is ``a + before * p + after * q``. As p * q is always 0,
    its normal equations solve in closed form.
    """
    whole = Window.partitionBy(*keys)
    n, x = F.count(F.lit(1)).over(whole), F.col(period).cast("double")
    # The line is taken away first, which changes no residual and keeps the sums small.
    line = F.avg(y).over(whole) + F.regr_slope(F.col(y), x).over(whole) * (x - F.avg(x).over(whole))
    points = series.repartition(*keys).withColumns({
        "_n": n, "_rest": F.col(y) - line, "_slope": F.regr_slope(F.col(y), x).over(whole),
        "_bends": F.collect_list(period).over(whole),
    }).where(F.col("_n") >= min_periods)
    bends = F.slice(F.array_sort("_bends"), F.lit(3), (F.col("_n") - 4).cast("int"))
    tried = points.withColumn("_bend", F.explode(bends)).withColumns({
        "_p": F.least(F.col(period) - F.col("_bend"), F.lit(0)).cast("double"),
        "_q": F.greatest(F.col(period) - F.col("_bend"), F.lit(0)).cast("double"),
    })
    trial = Window.partitionBy(*keys, "_bend")
    p, q, r = F.col("_p"), F.col("_q"), F.col("_rest")
    sums = tried.withColumns({
        "_sp": F.sum(p).over(trial), "_sq": F.sum(q).over(trial), "_spp": F.sum(p * p).over(trial),
        "_sqq": F.sum(q * q).over(trial), "_sr": F.sum(r).over(trial), "_spr": F.sum(p * r).over(trial),
        "_sqr": F.sum(q * r).over(trial),
    })
    level = (F.col("_sr") - F.col("_sp") * F.col("_spr") / F.col("_spp") - F.col("_sq") * F.col("_sqr") / F.col("_sqq")) / (
        F.col("_n") - F.col("_sp") * F.col("_sp") / F.col("_spp") - F.col("_sq") * F.col("_sq") / F.col("_sqq"))
    fits = sums.withColumn("_a", level).withColumns({
        "_before": (F.col("_spr") - F.col("_a") * F.col("_sp")) / F.col("_spp"),
        "_after": (F.col("_sqr") - F.col("_a") * F.col("_sq")) / F.col("_sqq"),
    }).withColumn("_miss", r - F.col("_a") - F.col("_before") * p - F.col("_after") * q)
    bend = fits.groupBy(*keys, "_bend").agg(
        F.sum(F.col("_miss") * F.col("_miss")).alias("_sse"), F.sum(r * r).alias("_line"), F.first("_n").alias("n_periods"),
        F.first(F.col("_slope") + F.col("_before")).alias("slope_before"),
        F.first(F.col("_slope") + F.col("_after")).alias("slope_after"))
    best = bend.withColumn("_least", F.min("_sse").over(whole)).where(F.col("_sse") <= F.col("_least") + TIE)
    chosen = best.withColumn("_nth", F.row_number().over(whole.orderBy("_bend"))).where("_nth = 1")
    return chosen.select(*keys, "n_periods", F.col("_bend").alias("break_year"), "slope_before", "slope_after",
                         F.sqrt(F.col("_sse") / F.col("n_periods")).alias("rmse_break"),
                         F.sqrt(F.col("_line") / F.col("n_periods")).alias("rmse_line"))
