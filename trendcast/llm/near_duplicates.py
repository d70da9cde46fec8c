"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least ``similarity`` percent. Candidates come from PartEnum signatures:

* Sizes are cut into bands. In a band the shingle domain is cut into parts, and
  a set's signatures are hashes of what it holds in each part. Two similar sets
  of size m differ in at most ``m * (1 - s) / s`` shingles, and each of those
  spoils one part, so similar sets share a signature. A set close to the next
  band's sizes is signed there too. In the lowest band each shingle is a part.
* A set keeps only as many signatures as the bound asks for, in any order that is
  the same for all sets, and ``SPARE`` more. Rare signatures come first, by a
  table of counts over the whole corpus, so a passage that very many documents
  carry forms a bucket only where documents have little else. The spare ones let
  a set leave its most crowded buckets. Neither loses a link.

PartEnum also enumerates subsets of the parts. With rare signatures first, single
parts are selective enough, and each set has far fewer of them than subsets.

Equal sets count as one node, so copies are never paired. A bucket is linked
as a star first; only members of buckets that still hold several groups are
compared with each other. Every candidate pair is checked on its full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendcast.llm.graph import components, settled
from trendcast.llm.words import Words, mix, shingles, span_hashes, words
from trendcast.sources.checkpoints import written

SHINGLE = 5
SIMILARITY = 80
SPARE = 8
LOWEST_BAND = 128
STAR_TURNS = 2
#: 64-bit words of a set's parity bits.
PARITY_WORDS = 16
_SEEN = 1 << 19
#: Signatures are counted in this many bins, sent in pieces of ``_PIECE`` bins.
BINS = 1 << 18
_PIECE = 1 << 14


def distinct_shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, shingle hash), sorted, each once per text; short texts are one shingle."""
    hashes = found.hashes()
    starts, values = shingles(hashes, found.bounds, size)
    short = np.flatnonzero((found.counts > 0) & (found.counts < size))
    owner = np.concatenate([np.searchsorted(found.bounds, starts, "right") - 1, short])
    values = np.concatenate([values, span_hashes(hashes, found.bounds[short], found.bounds[short + 1])])
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    first = np.ones(len(owner), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])
    return owner[first], values[first]


def _sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk of texts: owners and shingles, set sizes and one hash per set."""
    for found in words(column, lower=True):
        owner, values = distinct_shingles(found, size)
        sizes = np.bincount(owner, minlength=len(found.counts))
        node = np.zeros(len(sizes), np.uint64)
        np.add.at(node, owner, mix(values))
        yield owner, values, sizes, mix(node + sizes.astype(np.uint64))


def _signatures(owner: np.ndarray, values: np.ndarray, sizes: np.ndarray,
                similarity: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(band, set index, signature): all signatures of the sets, one for each part that holds a shingle."""
    band = np.where(sizes < LOWEST_BAND, 0, np.log2(np.maximum(sizes, 1) / LOWEST_BAND).astype(int) + 1)
    reaches = 100 * sizes >= similarity * LOWEST_BAND * 2 ** band
    for tag in range(int(band.max(initial=0)) + 2):
        members = (sizes > 0) & ((band == tag) | (reaches & (band == tag - 1)))
        if not members.any():
            continue
        own = members[owner]
        who, what = owner[own], values[own]
        if tag:
            parts = int(1.4 * LOWEST_BAND * 2 ** tag * (100 - similarity) / similarity) + 1
            cell = (np.cumsum(members) - 1)[who] * parts + (what % np.uint64(parts)).astype(np.int64)
            content = np.zeros(int(members.sum()) * parts, np.uint64)
            np.add.at(content, cell, mix(what))
            full = np.unique(cell)
            who, what = np.flatnonzero(members)[full // parts], content[full] + (full % parts).astype(np.uint64)
        yield tag, who, mix(what + np.uint64(tag * 0x9E3779B97F4A7C15 % 2 ** 64))


def signatures(owner: np.ndarray, values: np.ndarray, sizes: np.ndarray, similarity: int,
               crowds: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(set index, signature, slot) by band; slot holds the band and the number of spare signatures.

    Those whose bin is lowest in ``crowds`` are kept.
    """
    need = sizes * (100 - similarity) // similarity + 1
    for tag, who, signed in _signatures(owner, values, sizes, similarity):
        crowd = np.zeros(len(signed), np.uint8) if crowds is None else crowds[_bin(signed)]
        order = np.lexsort((signed, crowd, who))
        who, signed = who[order], signed[order]
        rank = np.arange(len(who)) - np.searchsorted(who, who)
        kept = rank < need[who] + SPARE
        who, signed = who[kept], signed[kept]
        spare = np.bincount(who, minlength=len(sizes)) - need
        yield who, signed, (tag * 64 + np.maximum(spare, 0))[who]


def _bin(signed: np.ndarray) -> np.ndarray:
    return (signed % np.uint64(BINS)).astype(np.int64)


def _describe(size: int, similarity: int):
    """Size and hash of each document's set; then, in rows of their own, how many signatures fell into each bin."""
    names = ["id", "text_key", "n_shingles", "node", "piece", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, batch = np.zeros(BINS, np.uint32), None
        for batch in batches:
            found = []
            for owner, values, sizes, node in _sets(batch.column("text"), size):
                found.append((sizes, node))
                for _, _, signed in _signatures(owner, values, sizes, similarity):
                    counts += np.bincount(_bin(signed), minlength=BINS).astype(np.uint32)
            if found:
                sizes, nodes = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("text_key"), pa.array(sizes.astype(np.int64)),
                     pa.array(nodes.view(np.int64), mask=sizes == 0), pa.nulls(len(sizes), pa.int32()),
                     pa.nulls(len(sizes), pa.binary())], names)
        if counts.any():
            pack = zstandard.ZstdCompressor().compress
            pieces = [pack(counts[i:i + _PIECE].tobytes()) for i in range(0, BINS, _PIECE)]
            none = pa.nulls(len(pieces), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(pieces), batch.schema.field("id").type), none, none, none,
                 pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())], names)
    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack, sums = zstandard.ZstdDecompressor().decompress, {}
    for batch in batches:
        for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts").to_pylist()):
            sums[piece] = sums.get(piece, 0) + np.frombuffer(unpack(counts), np.uint32).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())],
                                     ["piece", "counts"])


def _crowds(counted: DataFrame) -> np.ndarray:
    """How crowded each bin is, as twice the binary logarithm of its count; a table of fixed size."""
    crowds = np.zeros(BINS, np.uint8)
    for row in counted.repartition("piece").mapInArrow(_add_counts, "piece int, counts binary").collect():
        crowds[row.piece * _PIECE:(row.piece + 1) * _PIECE] = 2 * np.log2(np.frombuffer(row.counts, np.int64) + 1)
    return crowds


def _sign(size: int, similarity: int, crowds: Broadcast[np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for owner, values, sizes, node in _sets(batch.column("text"), size):
                # A set signed by this task before adds nothing; copies mostly end here.
                new = np.zeros(len(node), bool)
                for i, key in enumerate(node.tolist()):
                    if key not in seen:
                        seen.add(key)
                        new[i] = True
                if len(seen) > _SEEN:
                    seen.clear()
                held = new[owner]
                for who, signed, slot in signatures(owner[held], values[held], np.where(new, sizes, 0), similarity,
                                                     crowds.value):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(signed.view(np.int64)), pa.array(node[who].view(np.int64)),
                         pa.array(slot.astype(np.int32))], ["signature", "node", "slot"])
    return run


def _outline(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, values, sizes, node in _sets(batch.column("text"), size):
                parity = np.zeros((len(sizes), PARITY_WORDS), np.uint64)
                bit = mix(values) % np.uint64(64 * PARITY_WORDS)
                np.bitwise_xor.at(parity, (owner, (bit // np.uint64(64)).astype(np.int64)), np.uint64(1) << bit % np.uint64(64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node.view(np.int64)), pa.array(sizes.astype(np.int64)),
                     pa.FixedSizeListArray.from_arrays(pa.array(parity.view(np.int64).ravel()), PARITY_WORDS).cast(pa.list_(pa.int64()))],
                    ["node", "size", "parity"])
    return run


def _plausible(similarity: int) -> str:
    """Condition on size and parity columns ``_a`` and ``_b`` that every similar pair of sets meets."""
    differing = " + ".join(f"bit_count(parity_a[{i}] ^ parity_b[{i}])" for i in range(PARITY_WORDS))
    return (f"100 * least(size_a, size_b) >= {similarity} * greatest(size_a, size_b) "
            f"and {100 + similarity} * ({differing}) <= {100 - similarity} * (size_a + size_b)")


def _similar(size: int, similarity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("text_a", "text_b"):
                sets = []
                for owner, values, sizes, _ in _sets(batch.column(name), size):
                    sets += np.split(values, np.cumsum(sizes)[:-1])
                sides.append(sets)
            common = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides)], np.int64)
            total = np.array([len(a) + len(b) for a, b in zip(*sides)], np.int64) - common
            yield batch.select(["a", "b"]).filter(pa.array(100 * common >= similarity * total))
    return run


def _bucket_members(keyed: DataFrame, size: int, similarity: int, crowds: np.ndarray) -> DataFrame:
    """(signature, node) of all buckets that several nodes share, without those that nodes may leave."""
    shared_crowds = keyed.sparkSession.sparkContext.broadcast(crowds)
    signed = keyed.select("text").mapInArrow(_sign(size, similarity, shared_crowds), "signature long, node long, slot int")
    bucket = Window.partitionBy("signature")
    shared = (signed.withColumns({"least": F.min("node").over(bucket), "most": F.max("node").over(bucket),
                                  "crowd": F.count("node").over(bucket)})
              .filter("least <> most").select("signature", "node", "slot", "crowd").distinct())
    by_crowd = Window.partitionBy("node", "slot").orderBy(F.desc("crowd"), "signature")
    return (shared.withColumn("place", F.row_number().over(by_crowd))
            .filter("place > slot % 64").select("signature", "node"))


def _links(spark: SparkSession, members: DataFrame, texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """Verified links that join every similar pair of nodes, directly or through others."""
    def verified(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                .select("a", "b", "text_a", "text_b"))
        return settled(both.mapInArrow(_similar(size, similarity), "a long, b long"))

    def side(name: str) -> DataFrame:
        return outlines.toDF(name, f"size_{name}", f"parity_{name}")

    hubs = members.groupBy("signature").agg(F.min("node").alias("hub"))
    tried = settled(members.join(hubs, "signature").groupBy("node").agg(F.min("hub").alias("hub"))
                        .filter("hub < node").toDF("b", "a").select("a", "b"))
    links = verified(tried)
    outlines = written(texts.select("text").mapInArrow(_outline(size), "node long, size long, parity array<long>"))
    for turn in range(1, STAR_TURNS + 1):
        labels = components(links).toDF("node", "label")
        placed = (members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
                  .coalesce(max(members.rdd.getNumPartitions(), 1)))
        pick = F.xxhash64("node", F.lit(turn))
        several = (placed.groupBy("signature").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                                   F.min_by(F.struct("node", "label"), pick).alias("hub"))
                   .filter("low <> high").select("signature", "hub"))
        rest = settled(placed.join(several, "signature"))
        if rest.isEmpty():
            break
        if turn < STAR_TURNS:
            pairs = (rest.filter("label <> hub.label").select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b"))
                     .distinct().join(side("a"), "a").join(side("b"), "b").filter(_plausible(similarity)))
        else:
            sides = [rest.select("signature", F.col("node").alias(x), F.col("label").alias(f"label_{x}")).join(side(x), x) for x in "ab"]
            pairs = sides[0].join(sides[1], (sides[0].signature == sides[1].signature) & F.expr(
                f"a < b and label_a <> label_b and {_plausible(similarity)}"))
        pairs = settled(pairs.select("a", "b").distinct().join(tried, ["a", "b"], "left_anti"))
        links, tried = links.union(verified(pairs)), tried.union(pairs)
    return links


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          similarity: int = SIMILARITY, size: int = SHINGLE) -> DataFrame:
    """One row per document: id, text_key, n_shingles, component, component_id.

    ``component_id`` is the smallest id among the documents reachable by links.
    Texts are compared with A-Z in lower case. A text with fewer than ``size``
    words is one shingle; NULL, empty and blank texts have none, link with
    nothing and carry their own id and a NULL component. Repeated rows come
    back repeated, in one component; a NULL id is never a component's id unless
    the component has no other. Other columns are ignored.
    """
    if not 80 <= similarity <= 100:
        raise ValueError("similarity is a percentage of 80 or more")
    keyed = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.xxhash64(text_column).alias("text_key"))
    id_type = docs.schema[id_column].dataType.simpleString()
    described = written(keyed.mapInArrow(
        _describe(size, similarity), f"id {id_type}, text_key long, n_shingles long, node long, piece int, counts binary"))
    crowds = _crowds(described.filter("piece is not null").select("piece", "counts"))
    described = described.filter("piece is null").drop("piece", "counts")
    members = settled(_bucket_members(keyed, size, similarity, crowds))
    # One document stands for each node that has a bucket; only these texts move.
    # Copies are reduced before they meet, so a text found very often is no burden to one task.
    chosen = (described.filter("node is not null").groupBy("node").agg(F.min(F.struct("id", "text_key")).alias("doc"))
              .join(members.select("node").distinct(), "node", "left_semi").select("node", "doc.*"))
    texts = written(keyed.join(chosen.withColumnsRenamed({"id": "_id", "text_key": "_key"}),
                               F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
                    .select("node", "text").dropDuplicates(["node"]))
    labels = components(_links(docs.sparkSession, members, texts, size, similarity)).toDF("node", "component")
    placed = (described.join(labels, "node", "left")
              .select("id", "text_key", "n_shingles", F.coalesce("component", "node").alias("component")))
    least = placed.filter("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return (placed.join(least, "component", "left")
            .select("id", "text_key", "n_shingles", "component", F.coalesce("component_id", "id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         similarity: int = SIMILARITY, size: int = SHINGLE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Of repeated rows one stays. Documents without words all stay.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, similarity, size)
    verdicts = (groups.filter("component is not null")
                .groupBy("id", "text_key", "component", "component_id").agg(F.count("*").alias("copies"))
                .groupBy("component", "component_id")
                .agg(F.min(F.struct("id", "text_key")).alias("first"), F.min("id").alias("least"))
                .select(F.col("first.id").alias("_id"), F.col("first.text_key").alias("_key")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("text_key"))
    blank = F.coalesce(~F.col("text").rlike("[^\\x20\\x09-\\x0D]"), F.lit(True))
    kept = (rows.filter(~blank).join(verdicts, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")),
                                     "left_semi")
            .dropDuplicates(["id", "text_key"]))
    return kept.select("row.*").union(rows.filter(blank).select("row.*"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and its near-duplicate group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
