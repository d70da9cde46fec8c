"""Removal of passages that occur more than once, in one document or in several.

Every run of ``WINDOW`` words is an edge of a De Bruijn graph whose nodes are
the runs of one word less. Edges are never shuffled one by one:

* Consecutive windows that share their anchor (the word run of lowest hash in
  the window) form a path. Equal windows have equal anchors, so they meet in
  paths of the same anchor.
* A path whose whole word sequence occurs twice is repeated as it stands. This
  settles the inside of long repeated passages with one row per path.
* A path that occurs once, but whose anchor occurs elsewhere, branches off
  somewhere. Only its windows are compared one by one, with those of one
  occurrence of each other path of that anchor.

What is found keeps its document and word positions; the covered words are cut
from the text itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendcast.llm.words import Words, span_hashes, words
from trendcast.sources.checkpoints import written

WINDOW = 35
ANCHOR = 12
_PLACE = np.uint64((1 << 28) - 1)


def window_anchors(found: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window start, start of its anchor, word hashes) for every window inside one text."""
    hashes = found.hashes()
    starts = np.flatnonzero(np.arange(len(hashes)) + size <= np.repeat(found.bounds[1:], found.counts))
    anchor = min(ANCHOR, size)
    if not len(starts):
        return starts, starts, hashes
    places = np.arange(len(hashes) - anchor + 1)
    lowest = span_hashes(hashes, places, places + anchor) & ~_PLACE | places.astype(np.uint64)
    width, wanted = 1, size - anchor + 1
    while width < wanted:  # minima of runs, doubled until they span the window
        step = min(width, wanted - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    return starts, (lowest[starts] & _PLACE).astype(np.int64), hashes


def _paths(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column("text")):
                starts, anchors, hashes = window_anchors(found, size)
                if not len(starts):
                    continue
                opens = np.ones(len(starts), bool)
                opens[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
                first = np.flatnonzero(opens)
                last = np.append(first[1:], len(starts)) - 1
                owner = np.searchsorted(found.bounds, starts[first], "right") - 1
                at, text = anchors[first], pa.array(found.first + owner)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hashes(hashes, at, at + min(ANCHOR, size)).view(np.int64)),
                     pa.array(span_hashes(hashes, starts[first], starts[last] + size).view(np.int64)),
                     batch.column("id_key").take(text), batch.column("text_key").take(text),
                     pa.array((starts[first] - found.bounds[owner]).astype(np.int32)),
                     pa.array((starts[last] - found.bounds[owner]).astype(np.int32))],
                    ["anchor", "path", "id_key", "text_key", "start", "stop"])
    return run


def _covered(spans: pa.Array, found: Words, length: int) -> np.ndarray:
    """Which words lie in the spans of their text; a span reaches ``length`` words past its stop."""
    steps = np.zeros(len(found.starts) + 1, np.int64)
    for i in range(len(found.counts)):
        own = spans[found.first + i].as_py()
        if own:
            low, high = np.array([(s["start"], s["stop"]) for s in own]).T + found.bounds[i]
            np.add.at(steps, low, 1)
            np.add.at(steps, high + length, -1)
    return steps[:-1].cumsum() > 0


def _windows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch.column("text")):
                starts, anchors, hashes = window_anchors(found, size)
                wanted = _covered(batch.column("spans"), found, 1)[starts]
                starts, anchors = starts[wanted], anchors[wanted]
                owner = np.searchsorted(found.bounds, starts, "right") - 1
                text = pa.array(found.first + owner)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hashes(hashes, anchors, anchors + min(ANCHOR, size)).view(np.int64)),
                     pa.array(span_hashes(hashes, starts, starts + size).view(np.int64)),
                     batch.column("id_key").take(text), batch.column("text_key").take(text),
                     pa.array((starts - found.bounds[owner]).astype(np.int32))],
                    ["anchor", "window", "id_key", "text_key", "start"])
    return run


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for found in words(batch.column("text")):
                gone = _covered(batch.column("spans"), found, size)
                data = found.data.tobytes()
                spans = list(zip(found.starts.tolist(), found.ends.tolist(), gone.tolist()))
                for low, high in zip(found.bounds[:-1], found.bounds[1:]):
                    kept.append(b" ".join([data[a:b] for a, b, out in spans[low:high] if not out]).decode())
                    n_words.append(high - low)
                    n_removed.append(int(gone[low:high].sum()))
            if n_words:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                    ["row", "n_words", "n_removed", "kept"])
    return run


def _spans(table: DataFrame) -> DataFrame:
    return (table.groupBy("id_key", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
            .withColumnsRenamed({"id_key": "_id_key", "text_key": "_text_key"}))


def _same_text() -> Column:
    return F.col("id_key").eqNullSafe(F.col("_id_key")) & F.col("text_key").eqNullSafe(F.col("_text_key"))


def cut_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          size: int = WINDOW, keep: list[str] | None = None) -> DataFrame:
    """(row, n_words, n_removed, kept): each input row, its word counts and its other words.

    A word goes if a window of ``size`` words around it also starts anywhere
    else in the input; all occurrences go, the first included. Kept words are
    joined by one blank. NULL, empty and wordless texts keep no word and lose
    none. A repeated row repeats its text, so it loses every word that a window
    covers. ``keep`` names the columns in ``row``; all by default.
    """
    texts = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep or docs.columns)).alias("row"),
                        F.col(f"`{text_column}`").cast("string").alias("text"),
                        F.xxhash64(f"`{id_column}`").alias("id_key"), F.xxhash64(f"`{text_column}`").alias("text_key"))
    keyed = texts.select("text", "id_key", "text_key")
    place = "id_key long, text_key long, start int"
    paths = keyed.mapInArrow(_paths(size), f"anchor long, path long, {place}, stop int")
    counted = paths.groupBy("anchor", "path").agg(F.count("*").alias("n"), F.min("id_key").alias("witness"))
    anchors = (counted.groupBy("anchor").agg(F.sum("n").alias("total"), F.min("n").alias("least")).filter("total > 1"))
    states = counted.join(anchors, "anchor").select("anchor", "path", "n", "least", "witness")
    marks = written(paths.join(states, ["anchor", "path"])
                    .select("id_key", "text_key", "start", "stop", "n", "least", "witness"))
    branching = _spans(marks.filter("n = 1 or (least = 1 and id_key = witness)"))
    windows = written(texts.join(branching, _same_text()).select("text", "id_key", "text_key", "spans")
                      .mapInArrow(_windows(size), f"anchor long, window long, {place}"))
    twice = windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).filter("n > 1").select("anchor", "window")
    found = windows.join(twice, ["anchor", "window"], "left_semi").select("id_key", "text_key", "start", F.col("start").alias("stop"))
    spans = _spans(marks.filter("n > 1").select("id_key", "text_key", "start", "stop").union(found))
    joined = texts.join(spans, _same_text(), "left").select("row", "text", "spans")
    schema = T.StructType([joined.schema["row"], *T.StructType.fromDDL("n_words long, n_removed long, kept string").fields])
    return joined.mapInArrow(_cut(size), schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of words, of removed words, and a digest of the rest."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return cut_repeated_passages(docs, keep=["doc_id"]).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
