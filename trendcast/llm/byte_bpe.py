"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Merging pairs by rank gives each byte string exactly one encoding, and a
sequence of tokens is such an encoding if and only if each two neighbours are.
So every prefix has one valid last token: the token that ends there and follows
the last token of the prefix before it. Storing these tokens makes appending
exact (old prefixes keep theirs) and lets an edit stop as soon as the stored
tokens agree again.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.llm.pieces import KnownPieces, split_each, text_ids
from trendcast.llm.rows import with_text_columns

#: How the vocabulary's texts are split before encoding; each match is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Entries of each of the two generations of a cache.
_CACHE = 120_000
_NO_RANK = 1 << 62
#: Pieces of up to so many bytes are encoded together, so many at a time.
_SHORT, _TOGETHER = 64, 40_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Cache(dict):
    """A bounded dictionary: when it is full, what was not used for as long as it took to fill is dropped."""

    def __init__(self):
        super().__init__()
        self.older: dict = {}

    def recall(self, key):
        """The value of a key that was used a while ago, which counts as new use, or None."""
        found = self.older.pop(key, None)
        if found is not None:
            self.keep(key, found)
        return found

    def keep(self, key, value) -> None:
        if len(self) >= _CACHE:
            self.older = dict(self)
            self.clear()
        self[key] = value


class PrefixEncoder:
    """Encodes byte strings with a table of ranked tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks), default=1)
        self._follows = _Cache()
        self._halves: dict[bytes, tuple[bytes, ...] | None] = {}

    def merged(self, data: bytes, below: int = _NO_RANK) -> list[bytes]:
        """The encoding by its definition: join the neighbours of lowest rank until none ``below`` the given one is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], _NO_RANK), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens (or ``right`` alone, if ``left`` is empty) are the encoding of their joined bytes."""
        pair = left, right
        found = self._follows.get(pair)
        if found is None:
            found = self._follows.recall(pair)
        if found is None:
            found = self._stay_apart(left, right) if left else self.merged(right) == [right]
            self._follows.keep(pair, found)
        return found

    def halves(self, token: bytes) -> tuple[bytes, ...] | None:
        """The two tokens that ``token`` is joined from, none for a single byte; None if its rank doesn't tell when."""
        if token not in self._halves:
            parts = self.merged(token, self.ranks[token])
            early = all(len(part) == 1 or self.ranks.get(part, _NO_RANK) < self.ranks[token] for part in parts)
            self._halves[token] = () if len(token) == 1 else tuple(parts) if len(parts) == 2 and early else None
        return self._halves[token]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether no join crosses the border between two tokens while their bytes are merged.

        The joins that made them are taken back, the latest first. A join across
        the border must not come before any of these; of equal ranks the one
        further left comes first.
        """
        first, second, limit = left, right, _NO_RANK
        while self.ranks.get(first + second, _NO_RANK) >= limit or first + second not in self.ranks:
            parts, others = self.halves(first), self.halves(second)
            if parts is None or others is None:
                return self.merged(left + right) == [left, right]
            if not parts and not others:
                return True
            if others and (not parts or self.ranks[second] >= self.ranks[first]):
                limit, second = self.ranks[second] + 1, others[0]
            else:
                limit, first = self.ranks[first], parts[1]
        return False

    def extend(self, data: bytes, last: list[bytes]) -> list[bytes]:
        """Add the last tokens of the prefixes of ``data`` that ``last`` does not cover yet."""
        ranks, longest, follows = self.ranks, self.longest, self.follows
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - longest), end):
                token = data[start:end]
                if token in ranks and follows(last[start - 1] if start else b"", token):
                    last.append(token)
                    break
            else:
                raise ValueError(f"byte {data[end - 1]} has no token")
        return last

    def edit(self, data: bytes, last: list[bytes], start: int, stop: int, new: bytes) -> tuple[bytes, list[bytes]]:
        """Replace ``data[start:stop]`` and update ``last``, encoding anew only around the edit.

        Once as many prefixes in a row as the longest token has bytes keep
        their last token, all later ones do.
        """
        changed = data[:start] + new + data[stop:]
        result, shift, same = last[:start], len(new) - (stop - start), 0
        while len(result) < len(changed):
            self.extend(changed[:len(result) + 1], result)
            old = len(result) - 1 - shift
            same = same + 1 if old >= stop and last[old] == result[-1] else 0
            if same >= self.longest:
                return changed, result + last[old + 1:]
        return changed, result

    def tokens(self, last: list[bytes]) -> list[int]:
        """The encoding that the last tokens spell, from the end to the start."""
        found, end = [], len(last)
        while end:
            found.append(self.ranks[last[end - 1]])
            end -= len(last[end - 1])
        return found[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece; a piece that is itself a token is that token."""
        return [self.ranks[piece]] if piece in self.ranks else self.tokens(self.extend(piece, []))


class _Numbers:
    """A hash table from whole numbers to whole numbers from 0, searched for many keys at once."""

    def __init__(self, entries: dict[int, int]):
        bits = max(len(entries), 1).bit_length() + 2
        self.shift, self.keys, self.values = np.uint64(64 - bits), np.full(1 << bits, -1), np.full(1 << bits, -1, np.int32)
        keys, values = np.fromiter(entries.keys(), np.int64), np.fromiter(entries.values(), np.int32)
        at = self._places(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]] = keys[free]
            put = self.keys[at] == keys
            self.values[at[put]] = values[put]
            keys, values, at = keys[~put], values[~put], (at[~put] + 1) % len(self.keys)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 for unknown ones."""
        at = self._places(keys)
        met = self.keys[at]
        found = self.values[at]
        unsure = np.flatnonzero(met != keys)
        found[unsure] = -1
        unsure = unsure[met[unsure] >= 0]
        while len(unsure):
            at[unsure] = (at[unsure] + 1) % len(self.keys)
            met = self.keys[at[unsure]]
            same = met == keys[unsure]
            found[unsure[same]] = self.values[at[unsure[same]]]
            unsure = unsure[~same & (met >= 0)]
        return found


class BulkEncoder:
    """The prefix encoding of many short pieces at once, a step for all prefixes of equal length."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = PrefixEncoder(ranks)
        halves = {token: self.single.halves(token) for token in ranks}
        #: Whether ranks alone tell when each token is joined.
        self.regular = None not in halves.values() and len(set(ranks.values())) == len(ranks)
        if not self.regular:
            return
        self.size = max(ranks.values(), default=0) + 1
        self.left, self.right, self.length = np.full((3, self.size), -1, np.int32)
        nodes, edges, joins = {b"": 0}, {}, {}
        for token, rank in ranks.items():
            self.length[rank] = len(token)
            if halves[token]:
                self.left[rank], self.right[rank] = map(ranks.__getitem__, halves[token])
            for end in range(1, len(token) + 1):
                if token[:end] not in nodes:
                    nodes[token[:end]] = len(nodes)
                    edges[nodes[token[:end - 1]] << 8 | token[end - 1]] = nodes[token[:end]]
                if token[:end] in ranks and token[end:] in ranks:
                    joins[ranks[token[:end]] * self.size + ranks[token[end:]]] = rank
        self.edges, self.joins = _Numbers(edges), _Numbers(joins)
        self.token = np.array([ranks.get(prefix, -1) for prefix in nodes], np.int32)

    def _stay_apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """For each pair of tokens what ``PrefixEncoder._stay_apart`` tells."""
        apart, pair, limit = np.zeros(len(first), bool), np.arange(len(first)), np.full(len(first), self.size + 1)
        while len(pair):
            joined = self.joins.find(first * np.int64(self.size) + second)
            parts, others = self.right[first], self.left[second]
            free = (joined < 0) | (joined >= limit)
            done = (parts < 0) & (others < 0)
            apart[pair[free & done]] = True
            go = np.flatnonzero(free & ~done)
            pair, first, second, parts, others = pair[go], first[go], second[go], parts[go], others[go]
            later = (others >= 0) & ((parts < 0) | (second >= first))
            limit = np.where(later, second + 1, first)
            first, second = np.where(later, first, parts), np.where(later, others, second)
        return apart

    def _tokens_within(self, data: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and rank of every token that stands anywhere; ``room`` is how far each byte is from its piece's end."""
        at, node, starts, tokens = np.arange(len(data)), np.zeros(len(data), np.int64), [], []
        for step in range(int(room.max(initial=0))):
            node = self.edges.find(node << 8 | data[at + step]).astype(np.int64)
            on = node >= 0
            at, node = at[on], node[on]
            token = self.token[node]
            starts.append(at[token >= 0])
            tokens.append(token[token >= 0])
            more = room[at] > step + 1
            at, node = at[more], node[more]
        return np.concatenate([*starts, np.zeros(0, np.int64)]), np.concatenate([*tokens, np.zeros(0, np.int32)])

    def _encode_short(self, pieces: list[bytes]) -> list[bytes]:
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data, ends = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes)
        begin = np.repeat(ends - sizes, sizes)
        starts, tokens = self._tokens_within(data, np.repeat(ends, sizes) - np.arange(len(data)))
        stops = starts + self.length[tokens]
        prefix = stops - begin[starts]
        order = np.argsort(prefix.astype(np.int16), kind="stable")
        last = np.full(len(data), -1, np.int32)
        for group in np.split(order, np.cumsum(np.bincount(prefix))[:-1]):
            start, token = starts[group], tokens[group]
            valid = start == begin[start]
            inner = np.flatnonzero(~valid)
            valid[inner] = self._stay_apart(last[start[inner] - 1], token[inner])
            last[stops[group[valid]] - 1] = token[valid]
        if (last < 0).any():
            raise ValueError(f"byte {data[last.argmin()]} has no token")
        used, at, floor = np.zeros(len(data), bool), ends[sizes > 0] - 1, (ends - sizes)[sizes > 0]
        while len(at):
            used[at] = True
            at = at - self.length[last[at]]
            at, floor = at[at >= floor], floor[at >= floor]
        ids, until = last[used].astype("<i4").tobytes(), (4 * np.append(0, np.cumsum(used))[np.append(0, ends)]).tolist()
        return [ids[a:b] for a, b in zip(until, until[1:])]

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Token ids of each piece as little-endian 32-bit integers."""
        coded = [piece.encode() for piece in pieces]
        short = [at for at, piece in enumerate(coded) if self.regular and len(piece) <= _SHORT]
        found: list[bytes] = [b""] * len(coded)
        for first in range(0, len(short), _TOGETHER):
            some = short[first:first + _TOGETHER]
            for at, ids in zip(some, self._encode_short([coded[at] for at in some])):
                found[at] = ids
        for at in set(range(len(coded))).difference(short):
            found[at] = np.array(self.single.encode(coded[at]), "<i4").tobytes()
        return found


def text_encoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.ListArray]:
    """A function from an array of texts to their token ids."""
    known, split = KnownPieces(BulkEncoder(ranks).encode), split_each(regex.compile(SPLIT).findall)

    def encode(texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *text_ids(texts, split, known)])
    return encode


#: The encoder that this Python worker used last, with the pieces it has met, kept from task to task.
_last_used: dict[str, Callable[[pa.Array], pa.ListArray]] = {}


def _kept_encoder(name: str, ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.ListArray]:
    """The worker's encoder for the ranks that ``name`` stands for."""
    if name not in _last_used:
        _last_used.clear()
        _last_used[name] = text_encoder(ranks)
    return _last_used[name]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """(row, ids): the token ids of every whole text; NULL and empty texts have none.

    The ranks, a table of bounded size, travel with the tasks. Repeated rows
    come back repeated; other columns are only carried.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex

    def make():
        encode = _kept_encoder(name, shared.value)
        return lambda texts: [encode(texts)]
    return with_text_columns(docs, text_column, make, "ids array<int>", keep)


def _decoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    tokens = [b""] * (max(ranks.values(), default=0) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    table = pa.array(tokens, pa.large_binary())

    def decode(lists: pa.Array) -> pa.Array:
        _, places, data = table.take(lists.flatten()).buffers()
        ends = np.frombuffer(places, np.int64)[np.append(0, np.cumsum(lists.value_lengths()))]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(ends), data]).cast(pa.binary())
    return decode


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (row, ids) with a column ``decoded``: the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _decoder(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decode(batch.column("ids"))], [*batch.schema.names, "decoded"])
    return encoded.mapInArrow(run, encoded.select("*", F.lit(b"").alias("decoded")).schema)


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """(row, ids, decoded): both steps in one pass over the texts, to check a corpus before its texts are dropped."""
    shared, name = docs.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex

    def make():
        encode, decode = _kept_encoder(name, shared.value), _decoder(shared.value)

        def run(texts: pa.Array) -> list[pa.Array]:
            ids = encode(texts)
            return [ids, decode(ids)]
        return run
    return with_text_columns(docs, text_column, make, "ids array<int>, decoded binary", keep)


def encoding_digests(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of an encode and decode round trip."""
    ranks = read_ranks(os.path.join(tokenizer_dir, RANK_FILE))
    coded = encode_and_decode(docs, ranks, keep=["doc_id"])
    return coded.select("row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_encodings(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return encoding_digests(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
