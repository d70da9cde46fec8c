"""Connected components of a link table, as Spark joins and aggregates.

Links are rewired again and again so that every node points at a smaller one,
until each component is a star around its smallest node. No step gathers the
neighbours of a node: minima are aggregated map-side first, then joined back,
and Spark splits a node with very many links over several tasks.

The passes are many and most of their tables small, so each table gets as many
partitions as its rows are worth. Otherwise every shuffle of a pass would leave
files for each of the session's shuffle partitions, full or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendcast.sources.checkpoints import materialize


ROWS_PER_PART = 25_000
LEAST_PARTS = 8


def parts_for(rows: int) -> int:
    """How many partitions a table of short rows is worth."""
    return max(LEAST_PARTS, rows // ROWS_PER_PART + 1)


def settled(table: DataFrame) -> DataFrame:
    """``table`` checkpointed, in as many partitions as its rows are worth."""
    table = materialize(table)
    return table.coalesce(parts_for(table.count()))


def _rewire(links: DataFrame, parts: int) -> DataFrame:
    """One pass: larger neighbours move to the smallest neighbour, then smaller ones do."""
    both = links.union(links.select("b", "a").toDF("a", "b"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    moved = (both.filter("b > a").join(least, "a")
             .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
             .coalesce(parts).distinct().coalesce(parts))
    least = moved.groupBy("a").agg(F.min("b").alias("least"))
    joined = moved.join(least, "a").coalesce(parts)
    return (joined.select("a", F.col("least").alias("b"))
            .union(joined.filter("b <> least").select("b", "least")).distinct().coalesce(parts))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, whose first two columns are linked nodes.

    The component is its smallest node. NULL nodes and links of a node with
    itself are ignored; an empty table gives an empty table.
    """
    a, b = links.columns[:2]
    links = settled(
        links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    sign = None
    while True:
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == sign or not now[0]:
            break
        sign, links = now, materialize(_rewire(links, parts_for(now[0])))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
