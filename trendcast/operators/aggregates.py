"""Grouped means, rankings, top-k, grid cells and approximate statistics.

Every mean here is the unweighted mean of rows. All of them are hash
aggregates with map-side partial aggregation, so a key holding a large share
of the rows costs one partial row per input partition, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendcast.sources.checkpoints import materialize


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def period_means(df: DataFrame, period: str, value: str, keys: Sequence[str] = (),
                 drop_null_keys: bool = True, mean: str = "rate", count: str = "n_rows") -> DataFrame:
    """Mean and row count per (keys, period); absent periods stay absent."""
    keys = list(keys)
    if keys and drop_null_keys:
        df = df.where(_not_null(keys))
    return df.groupBy(*keys, period).agg(
        F.avg(value).alias(mean), F.count(F.lit(1)).alias(count)
    )


def group_means(df: DataFrame, keys: Sequence[str], value: str, mean: str = "avg_rate",
                count: str = "n_rows") -> DataFrame:
    """Mean and row count per group; NULL keys form groups of their own."""
    return df.groupBy(*keys).agg(F.avg(value).alias(mean), F.count(F.lit(1)).alias(count))


def ranking_order(score: str, keys: Sequence[str], descending: bool = True) -> list[Column]:
    """Highest score first, ties broken by the keys ascending with NULL first."""
    first = F.col(score).desc() if descending else F.col(score).asc()
    return [first] + [F.col(k).asc_nulls_first() for k in keys]


def rank_rows(df: DataFrame, score: str, keys: Sequence[str], partition: Sequence[str] = (),
              name: str = "rank") -> DataFrame:
    """Number rows 1, 2, 3... by descending score with ties broken by key.

    Without ``partition`` the numbering is global; it is meant for aggregated
    tables whose size is the number of groups.
    """
    w = Window.partitionBy(*partition).orderBy(*ranking_order(score, keys))
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def rank_rows_distributed(df: DataFrame, score: str, keys: Sequence[str], name: str = "rank",
                          buckets: int = 256) -> DataFrame:
    """Number rows like :func:`rank_rows`, for tables too large for one task.

    Approximate quantiles of the score cut the rows into ``buckets`` ranges
    (equal scores always share a range); each range is counted, the counts
    become starting offsets, and rows are numbered inside their range in
    parallel. Only the ``buckets - 1`` cut points reach the driver, and the
    offset table joined back has at most ``buckets + 2`` rows. The input is
    read three times, so it is checkpointed first.
    """
    df = materialize(df)
    s = F.col(score)
    probabilities = [i / buckets for i in range(1, buckets)]
    cuts = df.where(s.isNotNull() & ~F.isnan(s)).agg(
        F.percentile_approx(score, probabilities, 10 * buckets)).first()[0] or []
    cut_array = F.array(*[F.lit(float(c)) for c in sorted(set(cuts))]) if cuts else F.array().cast("array<double>")
    above = F.size(F.filter(cut_array, lambda c: c > s))
    # Highest scores first: NaN (which sorts above all numbers), then ranges
    # by descending score, then NULL scores last.
    bucket = F.when(F.isnan(s), F.lit(-1)).when(s.isNull(), F.lit(buckets + 1)).otherwise(above)
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_bucket", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*ranking_order(score, keys))
    numbered = tagged.join(F.broadcast(offsets), "_bucket")
    return numbered.withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("int")).drop(
        "_bucket", "_offset")


def sort_bounded(df: DataFrame, *columns: str) -> DataFrame:
    """Sort a table whose size is bounded by a small domain, such as years.

    Meant for final outputs of at most one row per period or horizon year,
    computed after a shuffle: they are sorted in one partition, which skips
    the sampling job a global sort runs to pick range boundaries. Tables that
    grow with the data keep ``orderBy``.
    """
    return df.coalesce(1).sortWithinPartitions(*columns)


def top_k(df: DataFrame, score: str, keys: Sequence[str], k: int, name: str = "rank") -> DataFrame:
    """The k best rows by score, numbered.

    Sort and limit stay adjacent so the planner runs a distributed top-k
    (each partition keeps k rows) instead of a full sort.
    """
    best = df.orderBy(*ranking_order(score, keys)).limit(k)
    return rank_rows(best, score, keys, name=name)


def grid_means(df: DataFrame, lon: str, lat: str, value: str, cell: float = 1.0) -> DataFrame:
    """Row count and mean per grid cell of ``cell`` degrees.

    A value on a boundary belongs to the cell above it. Rows with a NULL or
    NaN coordinate are left out.
    """
    x = F.col(lon)
    y = F.col(lat)
    located = df.where(x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y))
    return located.groupBy(
        F.floor(x / F.lit(float(cell))).cast("bigint").alias("cell_lon"),
        F.floor(y / F.lit(float(cell))).cast("bigint").alias("cell_lat"),
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(value).alias("avg_rate"))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                     probabilities: Sequence[float], names: Sequence[str],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group, each an actual value of the group.

    ``accuracy`` bounds the rank error by ``n / accuracy``; the sketches merge
    across partitions, so no group is ever gathered in one place.
    """
    q = F.percentile_approx(value, list(probabilities), accuracy)
    out = df.groupBy(*keys).agg(q.alias("_q"), F.count(F.lit(1)).alias("n_rows"))
    return out.select(
        *keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "n_rows"
    )


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, name: str,
                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per group."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(column, rsd).cast("bigint").alias(name),
        F.count(F.lit(1)).alias("n_rows"),
    )
