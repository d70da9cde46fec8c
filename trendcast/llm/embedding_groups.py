"""Exact groups of near-equal embeddings by dual traversal of cover trees.

Vectors are scaled to length 1, so a cosine threshold is a distance threshold.
Equal vectors count as one. The others are dealt to the nearest of a bounded
number of pivots and cut into chunks; each chunk gets a cover tree of nested
levels with halving radii. Two trees are walked down together: a pair of nodes
is dropped when the distance of their centres exceeds both covering radii plus
the threshold. Surviving vectors are compared in double precision.

Every chunk meets every other, but is stored once: tasks read the trees of two
groups of chunks again instead of getting copies of their own. So disk use
grows with the number of vectors, not with that of the pairs of chunks.

Pivots that lie too far apart are pruned in the same way before any vector
moves. Where vectors are spread so evenly that no bound prunes, the work grows
with the square of their number.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.llm.graph import components
from trendcast.sources.checkpoints import written

COSINE = 0.9
CHUNK = 4096
MOST_PIVOTS = 1024
#: Trees that a task holds at once, beside the one it compares them with.
TREES_TOGETHER = 4
LEAST_PARTS = 8
#: Radii of the levels between the root, which covers everything, and the vectors themselves.
RADII = (1.0, 0.5, 0.25)
#: Allowance for rounding where distances are only used for pruning.
SLACK = 4e-3
_ROWS = 512


def build_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """Levels of a cover tree over unit vectors: per level its centres, their parents and covering radii.

    Each level keeps the centres of the one above. Level 0 is one root; the
    last level is every vector.
    """
    n = len(points)
    levels, nearest = [np.zeros(1, np.int64)], np.zeros(n, np.int64)  # nearest: centre of each vector, by place
    tree = {"centre0": levels[0], "parent0": np.zeros(1, np.int64)}
    covers = [nearest]
    for level, radius in enumerate((*RADII, 0.0), 1):
        if radius:
            centres, home = [], np.full(n, -1)
            bound = 1 - radius ** 2 / 2
            order = np.concatenate([levels[-1], np.setdiff1d(np.arange(n), levels[-1])])
            for point in order:
                if home[point] < 0 or len(centres) < len(levels[-1]):
                    near = (points @ points[point] >= bound) & (home < 0)
                    near[point] = True
                    home[near] = len(centres)
                    centres.append(point)
            centres = np.array(centres)
        else:
            centres, home = np.arange(n), np.arange(n)
        tree[f"centre{level}"], tree[f"parent{level}"] = centres, covers[-1][centres]
        # A vector belongs to the node of its own centre, so that children lie below their parents.
        covers.append(home)
        levels.append(centres)
    below = np.arange(n)
    for level in range(len(levels) - 1, -1, -1):
        if level < len(levels) - 1:
            below = tree[f"parent{level + 1}"][below]
        gap = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", points, points[levels[level][below]]), 0))
        reach = np.zeros(len(levels[level]))
        np.maximum.at(reach, below, gap)
        tree[f"reach{level}"] = reach
    return tree


def close_vectors(a: dict[str, np.ndarray], b: dict[str, np.ndarray], distance: float) -> np.ndarray:
    """Which pairs of vectors of two trees may lie within ``distance``."""
    left, right = a["points"].astype(np.float32), b["points"].astype(np.float32)
    open_pairs = np.ones((1, 1), bool)
    for level in range(len(RADII) + 2):
        if level:
            open_pairs = open_pairs[np.ix_(a[f"parent{level}"], b[f"parent{level}"])]
        rows, columns = np.flatnonzero(open_pairs.any(1)), np.flatnonzero(open_pairs.any(0))
        for i in range(0, len(rows), _ROWS):
            some = rows[i:i + _ROWS]
            limit = a[f"reach{level}"][some, None] + b[f"reach{level}"][None, columns] + (distance + SLACK)
            dots = left[a[f"centre{level}"][some]] @ right[b[f"centre{level}"][columns]].T
            open_pairs[np.ix_(some, columns)] &= dots >= 1 - np.square(limit, dtype=np.float32) / 2
    return open_pairs


def block_links(a: dict[str, np.ndarray], b: dict[str, np.ndarray], cosine: float) -> pd.DataFrame:
    """(node, n_links, root) of the linked vectors of two trees (or of one, given twice).

    ``root`` is the smallest node that the links of this block alone connect.
    """
    same = a is b
    maybe = close_vectors(a, b, np.sqrt(2 - 2 * cosine))
    if same:
        np.fill_diagonal(maybe, False)
    nodes = a["node"] if same else np.concatenate([a["node"], b["node"]])
    shift = 0 if same else len(a["node"])
    label, n_links = np.argsort(np.argsort(nodes)), np.zeros(len(nodes), np.int64)
    by_rank = np.sort(nodes)
    rows, columns = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
    for i in range(0, len(rows), _ROWS):
        some = rows[i:i + _ROWS]
        linked = (a["points"][some] @ b["points"][columns].T >= cosine) & maybe[np.ix_(some, columns)]
        n_links[some] += linked @ b["copies"][columns]
        if not same:
            n_links[columns + shift] += a["copies"][some] @ linked
        for row in np.flatnonzero(linked.any(1)):
            found = np.unique(np.append(label[columns[linked[row]] + shift], label[some[row]]))
            if len(found) > 1:
                label[np.isin(label, found)] = found[0]
    hit = n_links > 0
    return pd.DataFrame({"node": nodes[hit], "n_links": n_links[hit], "root": by_rank[label[hit]]})


def _nearest_pivot(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                dots = _unit(batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)) @ pivots.T
                best = dots.argmax(1)
                gap = np.sqrt(np.maximum(2 - 2 * dots[np.arange(len(best)), best], 0))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best.astype(np.int32)), pa.array(gap)],
                                                 [*batch.schema.names, "pivot", "gap"])
    return run


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _plant(rows: pd.DataFrame) -> pd.DataFrame:
    points = _unit(np.stack(rows["vector"].to_numpy()))
    file = io.BytesIO()
    np.savez(file, points=points, node=rows["node"].to_numpy(), copies=rows["copies"].to_numpy(), **build_tree(points))
    return rows[["pivot", "chunk"]].head(1).assign(tree=[file.getvalue()])


def _compare(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                chunk, tree, other, other_tree = (column[i].as_py() for column in batch.columns)
                a = dict(np.load(io.BytesIO(tree)))
                b = a if chunk == other else dict(np.load(io.BytesIO(other_tree)))
                yield pa.RecordBatch.from_pandas(block_links(a, b, cosine), preserve_index=False)
    return run


def _chunk_pairs(trees: DataFrame, n_chunks: int) -> DataFrame:
    """(chunk, tree, other, other_tree): each chunk with itself and, once, with each other one that may hold links.

    ``near`` lists the pivots whose vectors may link with those of a chunk.
    """
    parts = min(n_chunks, max(LEAST_PARTS, -(-n_chunks // TREES_TOGETHER)))
    dealt = trees.repartition(max(parts, 1))
    others = dealt.select(F.col("chunk").alias("other"), F.col("tree").alias("other_tree"), F.col("pivot").alias("other_pivot"))
    # Which of the two comes first alternates, so that all tasks get alike many pairs.
    once = F.expr("chunk = other or (chunk < other) = ((chunk + other) % 2 = 1)")
    pairs = dealt.join(others.hint("shuffle_replicate_nl"), once & F.array_contains("near", F.col("other_pivot")))
    return pairs.select("chunk", "tree", "other", "other_tree")


def embedding_groups(vectors: DataFrame, cosine: float = COSINE, id_column: str = "vec_id",
                     vector_column: str = "embedding") -> DataFrame:
    """(id, n_links, component_id): direct links of each vector and the smallest id it is connected to.

    Vectors link when their cosine is at least ``cosine``. Vectors that are
    NULL, empty, zero, of another length than most, or that hold a NULL or
    non-finite component link with nothing. Repeated rows count as vectors of
    their own. Other columns are ignored; an empty table gives an empty result.
    """
    spark, vector = vectors.sparkSession, F.col(f"`{vector_column}`")
    usable = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), vector.alias("vector"), usable.alias("usable"),
                          F.xxhash64(vector).alias("node"), F.xxhash64(F.lit(1), vector).alias("check"))
    lengths = rows.filter("usable").groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = lengths.n if lengths else 0
    rows = rows.withColumn("usable", F.col("usable") & (F.size("vector") == length))
    distinct = written(rows.filter("usable").groupBy("node", "check")
                       .agg(F.count("*").alias("copies"), F.first("vector").alias("vector")))
    wanted = min(MOST_PIVOTS, -(-distinct.count() // CHUNK))
    pivots = distinct.orderBy(F.xxhash64("node"), "node").limit(wanted).select("vector").collect()
    pivots = _unit(np.array([p.vector for p in pivots])) if pivots else np.zeros((1, 1))
    element = vectors.schema[vector_column].dataType.simpleString()
    placed = written(distinct.mapInArrow(_nearest_pivot(pivots),
                                         f"node long, check long, copies long, vector {element}, pivot int, gap double"))
    # One row per pivot, of which there are MOST_PIVOTS at most.
    cells = {c.pivot: c for c in placed.groupBy("pivot").agg(F.count("*").alias("n"), F.max("gap").alias("reach")).collect()}
    layout, n_chunks = [], 0
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    limit = np.sqrt(2 - 2 * cosine) + SLACK
    for p, c in sorted(cells.items()):
        near = [q for q in cells if apart[p, q] <= c.reach + cells[q].reach + limit]
        layout.append((p, n_chunks, -(-c.n // CHUNK), near))
        n_chunks += -(-c.n // CHUNK)
    layout = F.broadcast(spark.createDataFrame(layout, "pivot int, first int, parts int, near array<int>"))
    trees = written(placed.join(layout.drop("near"), "pivot")
                    .withColumn("chunk", (F.col("first") + F.pmod(F.xxhash64("node"), F.col("parts"))).cast("int"))
                    .select("pivot", "chunk", "node", "copies", "vector").groupBy("chunk")
                    .applyInPandas(_plant, "pivot int, chunk int, tree binary"))
    pairs = _chunk_pairs(trees.join(layout.select("pivot", "near"), "pivot"), n_chunks)
    linked = written(pairs.mapInArrow(_compare(cosine), "node long, n_links long, root long"))
    groups = components(linked.select("node", "root")).toDF("node", "component")
    counts = linked.groupBy("node").agg(F.sum("n_links").alias("others"))
    nodes = (distinct.select("node", "check", "copies").join(counts, "node", "left").join(groups, "node", "left")
             .select("node", "check", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    found = (rows.select("id", "usable", F.when(F.col("usable"), F.col("node")).alias("node"), "check")
             .join(nodes, ["node", "check"], "left"))
    least = found.filter("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return found.join(least, "component", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of links, its group, and whether it stands for the group."""
    found = embedding_groups(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
