"""A trie of conversations: which beginnings they share, and how many words that saves.

Conversations are sorted by their turns and cut into ranges, the shards. Sorted
conversations are the trie in depth-first order, so each shard writes its part
as balanced parentheses: one pair per node, around the pairs of its subtree.
Finding the closing parenthesis delimits a subtree; counts of conversations, of
leaf pairs and of saved words are then differences of running sums.

Only the nodes on the first and the last path of a shard, its spines, can go on
in another shard. They leave the shard as partial sums and are merged: at most
two paths per shard, however many conversations there are. A conversation that
occurs very often is spread over many shards, as ranges also follow the ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendcast.sources.checkpoints import written

#: Ids in one piece of the list of conversations that end at a node shared between shards.
PIECE = 50_000
NOTHING = hashlib.sha256(b"").hexdigest()
_COUNTS = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_PARTS = f"kind string, key binary, parent_key binary, parent_conv_id long, {_COUNTS}, last_words long, ends string"
_SPINE = f"key binary, parent_conv_id long, {_COUNTS}"


def gather_messages(turns: DataFrame) -> DataFrame:
    """(conv_id, messages): the roles and texts of each conversation in the order of ``turn``, NULL first.

    Turns with the same number are ordered by role and text; NULL roles and texts
    become empty. Rows without a ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    one = turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("messages"))
    return one.select("conv_id", F.transform("messages", lambda m: F.struct(m["role"], m["text"])).alias("messages"))


class Parentheses:
    """A sequence of +1 (open) and -1 (close) with the least excess of ever larger blocks."""

    def __init__(self, steps: np.ndarray):
        self.lowest = [np.cumsum(steps)]
        while len(self.lowest[-1]) > 1:
            below = self.lowest[-1]
            if len(below) % 2:
                below = self.lowest[-1] = np.append(below, np.iinfo(np.int64).max)
            self.lowest.append(below.reshape(-1, 2).min(axis=1))

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The closing position of each opening one: the next place with a lower excess.

        All are searched at once: up through the blocks until the one to the right
        gets low enough, then down to the place in it.
        """
        at, level = opens.copy(), np.full(len(opens), -1)
        target = self.lowest[0][opens] - 1
        searching = np.arange(len(opens))
        for k, lowest in enumerate(self.lowest[:-1]):
            here = at[searching]
            hit = (here % 2 == 0) & (lowest[here | 1] <= target[searching])
            at[searching] = np.where(hit, here | 1, here // 2)
            level[searching[hit]] = k
            searching = searching[~hit]
        for k in range(len(self.lowest) - 1, 0, -1):
            down = np.flatnonzero(level >= k)
            left = at[down] * 2
            at[down] = np.where(self.lowest[k - 1][left] <= target[down], left, left + 1)
        return at


def _sum_before(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def _prefix_keys(turns: np.ndarray) -> list[bytes]:
    """A key for the first 0, 1, 2, ... turns of a conversation."""
    running, keys = hashlib.sha256(), [b""]
    for turn in turns:
        running.update(turn.tobytes())
        keys.append(running.digest()[:16])
    return keys


def shard_nodes(ids: np.ndarray, bounds: np.ndarray, turns: np.ndarray, words: np.ndarray) -> Iterator[list[tuple]]:
    """Rows of the trie of some conversations, sorted by their turns and then by id.

    ``bounds[i]:bounds[i + 1]`` are the turns of conversation ``i``: rows of two
    64-bit numbers in ``turns``, and their numbers of words.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(ids)), sizes)
    place = np.arange(len(turns)) - bounds[owner]
    earlier = np.maximum(owner - 1, 0)
    shared = (owner > 0) & (place < sizes[earlier])
    shared[shared] = (turns[shared] == turns[(bounds[earlier] + place)[shared]]).all(axis=1)
    # How many first turns each conversation has in common with the one before it.
    common, full = np.zeros(len(ids), np.int64), sizes > 0
    if full.any():
        common[full] = np.minimum.reduceat(np.where(shared, sizes[owner], place), bounds[:-1][full])
    new = place >= common[owner]

    opened = sizes - common
    closed = np.concatenate([[0], sizes[:-1] - common[1:]])
    steps = np.repeat(np.tile([-1, 1], len(ids)), np.column_stack([closed, opened]).ravel())
    steps = np.concatenate([[1], steps, np.full(sizes[-1] + 1, -1)])
    opens = np.flatnonzero(steps == 1)
    closes = Parentheses(steps).find_close(opens)
    n = len(opens)
    after = np.arange(n) + (closes - opens + 1) // 2  # the first node behind each subtree

    depth, last_words = np.concatenate([[0], place[new] + 1]), np.concatenate([[0], words[new]])
    end = np.cumsum(opened)  # the node at which each conversation ends
    ended = _sum_before(np.bincount(end, minlength=n))
    convs = ended[after] - ended[:-1]
    leaf_pairs = _sum_before((steps[:-1] == 1) & (steps[1:] == -1))
    leaves = leaf_pairs[closes] - leaf_pairs[opens]
    saved = _sum_before((convs - 1) * last_words)
    saved = saved[after] - saved[:-1]
    # Conversations of a subtree are neighbours, so their least id is that of a range.
    ranges = np.column_stack([ended[:-1], ended[after]]).ravel()
    least = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), ranges)[::2]
    # The parent is the nearest earlier node one level up.
    levels = np.sort(depth * n + np.arange(n))
    parent = levels[np.searchsorted(levels, (depth[1:] - 1) * n + np.arange(1, n)) - 1] % n
    parent = np.concatenate([[0], parent])

    spine = (np.arange(n) <= sizes[0]) | (after == n)
    first, last = _prefix_keys(turns[:bounds[1]]), _prefix_keys(turns[bounds[-2]:])
    keys = {int(v): (first if v <= sizes[0] else last)[depth[v]] for v in np.flatnonzero(spine)}
    inner = np.flatnonzero(~spine)
    hanging = [np.bincount(parent[inner], weight, n).astype(np.int64) for weight in (None, leaves[inner], saved[inner])]
    children = np.bincount(parent[1:], minlength=n)

    rows: list[tuple] = []
    for v in range(n):
        above, ending = int(parent[v]), ids[ended[v]:ended[v + 1]]
        if v not in keys:
            text = ",".join(map(str, ending.tolist()))
            rows.append(("node", None, keys.get(above), None if above in keys else int(least[above]), int(least[v]), int(depth[v]),
                         int(convs[v]), int(children[v]), int(leaves[v]), int(saved[v]), None,
                         hashlib.sha256(text.encode()).hexdigest() if text else NOTHING))
        else:
            rows.append(("spine", keys[v], keys[above] if v else None, None, int(least[v]), int(depth[v]), int(convs[v]),
                         *(int(part[v]) for part in hanging), int(last_words[v]), None))
            for i in range(0, len(ending), PIECE):
                piece = ending[i:i + PIECE].tolist()
                rows.append(("ends", keys[v], None, None, piece[0], *[None] * 6, ",".join(map(str, piece))))
        if len(rows) >= 10_000:
            yield rows
            rows = []
    yield rows


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    types = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(name, types[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, sizes, turns, words = [], [], [], []
    for batch in batches:
        ids.append(batch.column("conv_id").to_numpy(zero_copy_only=False))
        keys = batch.column("keys")
        sizes.append(np.diff(keys.offsets.to_numpy()))
        turns.append(np.frombuffer(b"".join(keys.flatten().to_pylist()), np.uint64).reshape(-1, 2))
        words.append(batch.column("words").flatten().to_numpy(zero_copy_only=False))
    if sum(map(len, ids)):
        bounds = _sum_before(np.concatenate(sizes))
        for rows in shard_nodes(np.concatenate(ids), bounds, np.concatenate(turns), np.concatenate(words).astype(np.int64)):
            yield _batch(rows, _arrow(_PARTS))


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the spine nodes from their partial sums, the deepest first."""
    nodes = {row["key"]: row for batch in batches for row in batch.to_pylist()}
    deepest_first = sorted(nodes.values(), key=lambda r: -r["depth"])
    for row in deepest_first:
        row["n_leaves"] += row["n_children"] == 0
        row["saved_tokens"] += (row["n_convs"] - 1) * row["last_words"]
        above = nodes.get(row["parent_key"])
        row["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
    schema = _arrow(_SPINE)
    yield _batch([tuple(row[name] for name in schema.names) for row in deepest_first], schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key of its pieces joined by commas; pieces arrive in order and are not kept."""
    schema = _arrow("key binary, ends_sha256 string")
    key, running = None, hashlib.sha256()
    for batch in batches:
        done = []
        for found, piece in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if found != key:
                if key is not None:
                    done.append((key, running.hexdigest()))
                key, running = found, hashlib.sha256(piece.encode())
            else:
                running.update(b"," + piece.encode())
        yield _batch(done, schema)
    if key is not None:
        yield _batch([(key, running.hexdigest())], schema)


def _turn_key(message: Column) -> Column:
    """16 bytes that tell a turn's role and text from those of any other."""
    role, text = F.coalesce(message["role"], F.lit("")), F.coalesce(message["text"], F.lit(""))
    return F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))


def _word_count(message: Column) -> Column:
    return F.regexp_count(F.coalesce(message["text"], F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def conversation_trie(conversations: DataFrame, shards: int | None = None) -> DataFrame:
    """One row per distinct beginning (the first ``depth`` turns) of the conversations.

    ``conversations`` has a ``conv_id`` and ``messages``, an array of (role,
    text); see :func:`gather_messages`. Columns: ``conv_id``, the smallest id
    among the conversations that begin so; ``depth``; ``parent_conv_id``, that of
    the beginning one turn shorter; ``n_convs``; ``n_children``; ``n_leaves``,
    the beginnings in the subtree that no conversation continues;
    ``saved_tokens``, the words that need no second storage or encoding in the
    subtree; ``ends_sha256``, a digest of the ids of the conversations that end
    there, in order.

    NULL and empty ``messages`` count for the root alone, NULL roles and texts as
    empty. Rows without an id are left out; a repeated id counts each time. No
    conversations give no rows. ``shards`` is left to Spark unless given. A task
    holds 24 bytes per turn of its shard.
    """
    messages = F.coalesce("messages", F.array().cast(conversations.schema["messages"].dataType))
    paths = written(conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform(messages, _turn_key).alias("keys"),
        F.transform(messages, _word_count).alias("words")))
    order = ["keys", "conv_id"]
    ranged = paths.repartitionByRange(shards, *order) if shards else paths.repartitionByRange(*order)
    parts = written(ranged.sortWithinPartitions(*order).mapInArrow(_shard, _PARTS))

    counts = [c.split()[0] for c in _COUNTS.split(", ")]
    sums = parts.filter("kind = 'spine'").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in counts[2:]), F.first("last_words").alias("last_words"))
    # At most two paths per shard meet here.
    merged = sums.repartition(1).mapInArrow(_merge_spines, _SPINE)
    ends = (parts.filter("kind = 'ends'").select("key", "conv_id", "ends").repartition("key")
            .sortWithinPartitions("key", "conv_id").mapInArrow(_digests, "key binary, ends_sha256 string"))
    spines = written(merged.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING))))

    columns = ["conv_id", "depth", "parent_conv_id", *counts[2:], "ends_sha256"]
    nodes = parts.filter("kind = 'node'").withColumnRenamed("ends", "ends_sha256")
    below = (nodes.filter(F.col("parent_key").isNotNull()).drop("parent_conv_id")
             .join(spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key"))
    return (nodes.filter(F.col("parent_key").isNull()).select(*columns)
            .unionByName(below.select(*columns)).unionByName(spines.select(*columns)))
