"""Values compared with those of their peers: outliers, ratios between groups, clusters on the map."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendcast.operators.aggregates import group_means
from trendcast.sources.checkpoints import materialize

#: Makes a median distance comparable with a standard deviation, for normally distributed values.
MAD_TO_SD = 0.6745


def exact_medians(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group the exact ``median`` and ``mad`` (median distance from it) and ``n_peers``.

    Values are first counted per distinct value, so a group of any size meets
    as its distinct values only: a few thousand for rates with one decimal.
    """
    counts = materialize(values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))
    medians = counts.groupBy(*keys).agg(F.percentile(value, 0.5, F.col("_n")).alias("median"), F.sum("_n").alias("n_peers"))
    # One row per group: as small as the list of groups.
    distance = F.abs(F.col(value) - F.col("median"))
    spread = counts.join(medians, list(keys)).groupBy(*keys, "median", "n_peers").agg(
        F.percentile(distance, 0.5, F.col("_n")).alias("mad"))
    return spread.select(*keys, "median", "mad", "n_peers")


def outliers(values: DataFrame, keys: Sequence[str], value: str, limit: float) -> DataFrame:
    """Rows whose robust score, ``0.6745 * (value - median) / mad`` of their group, is beyond ``limit``.

    ``keys`` must not be NULL. Groups in which over half the values are equal
    have a ``mad`` of 0 and give no rows.
    """
    medians = exact_medians(values, keys, value).where(F.col("mad") > 0)
    score = MAD_TO_SD * (F.col(value) - F.col("median")) / F.col("mad")
    return values.join(medians, list(keys)).withColumn("score", score).where(F.abs("score") > limit)


def ratios_to_whole(values: DataFrame, cell: Sequence[str], value: str, dimensions: Sequence[str], whole: str,
                    by: Sequence[str]) -> DataFrame:
    """Per dimension, group and ``by`` columns: mean of the group over the mean of everyone, same places.

    ``values`` holds one row per ``cell`` columns. In each dimension, a row
    whose text is not ``whole`` is paired with the row that has ``whole``
    there and equals it in the rest of the cell; rows without such a
    counterpart are left out. The counterpart is found within the few rows
    that share the rest of the cell, so nothing is joined.
    """
    found = {}
    for d in dimensions:
        same = Window.partitionBy(*(c for c in cell if c != d))
        found[f"_whole_{d}"] = F.max(F.when(F.col(d) == whole, F.col(value))).over(same)
    sides = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("group_value"), F.col(f"_whole_{d}").alias("overall"))
                      for d in dimensions))
    pairs = values.withColumns(found).select(*by, F.col(value).alias("_value"), F.explode(sides).alias("_side")).select(
        *by, "_value", "_side.*").where((F.col("group_value") != whole) & F.col("overall").isNotNull())
    return pairs.groupBy("dimension", "group_value", *by).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg("_value").alias("group_mean"), F.avg("overall").alias("overall_mean"),
    ).withColumn("ratio", F.try_divide("group_mean", "overall_mean"))


def map_clusters(rows: DataFrame, group: str, lon: str, lat: str, value: str, cell: float = 1.0,
                 limit: float = 1.96) -> DataFrame:
    """Grid cells whose neighbourhood is unusually high (``hot``) or low (``cold``), per ``group``.

    The Getis-Ord statistic ``z`` compares the mean rates of a cell and its
    eight neighbours with those of all non-empty cells of the group. It is
    NULL where the neighbourhood is the whole map or all cells are equal.
    Each cell sends its mean to its nine neighbours, so no pair of cells is
    searched for. Cells at both ends of the longitude are not neighbours.
    """
    x, y = F.col(lon), F.col(lat)
    located = rows.where(x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y) & F.col(group).isNotNull()).select(
        group, F.floor(x / cell).alias("cell_lon"), F.floor(y / cell).alias("cell_lat"), value)
    grid = materialize(group_means(located, [group, "cell_lon", "cell_lat"], value))
    # One row per group.
    whole = grid.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.avg("avg_rate").alias("_m"),
                                    F.stddev_pop("avg_rate").alias("_s"))
    steps = F.array(*(F.struct(F.lit(i).alias("x"), F.lit(j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    own = (F.col("_to.x") == 0) & (F.col("_to.y") == 0)
    near = grid.withColumn("_to", F.explode(steps)).groupBy(
        group, (F.col("cell_lon") + F.col("_to.x")).alias("cell_lon"), (F.col("cell_lat") + F.col("_to.y")).alias("cell_lat"),
    ).agg(F.max(F.when(own, F.col("avg_rate"))).alias("avg_rate"), F.count(F.lit(1)).alias("n_near"),
          F.sum("avg_rate").alias("_sum")).where(F.col("avg_rate").isNotNull())
    n, k = F.col("_n"), F.col("n_near")
    error = F.col("_s") * F.sqrt((n * k - k * k) / (n - 1))
    usable = (k < n) & (F.col("_s") > 1e-9 * F.abs("_m"))
    z = F.when(usable, (F.col("_sum") - F.col("_m") * k) / error)
    kind = F.when(F.col("z") >= limit, "hot").when(F.col("z") <= -limit, "cold").otherwise("none")
    return near.join(whole, group).withColumn("z", z).select(
        group, "cell_lon", "cell_lat", "avg_rate", "n_near", "z", kind.alias("kind"))
