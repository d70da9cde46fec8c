"""Token ids in compressed files that can be decoded in parallel, from any checkpoint.

A file is a Parquet part of coded blocks. Each block holds the ids of whole
consecutive documents, entropy-coded by a range asymmetric numeral system
(rANS) with one frequency table for all files. A block is dealt over ``LANES``
independent coder states, so numpy advances all of them in one step. Blocks
carry a checksum, and every ``CHECKPOINT`` steps the states and the place in the
stream, so a reader can start in the middle.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendcast.llm.pieces import KnownPieces, Split, text_ids
from trendcast.llm.words import text_buffers
from trendcast.sources.checkpoints import checkpoint_dir, written

LANES = 1024
BLOCK_TOKENS = 1 << 18
CHECKPOINT = 64
#: Frequencies add up to 2**SCALE_BITS; states stay in [2**32, 2**64).
SCALE_BITS = 20
TOKENIZER_FILE = "word_bpe_49k.json"
END = 1
#: A normalizer that changes nothing but case and white space in Latin-1 texts.
_FOLD_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
#: The split that ``_latin_pieces`` makes in lower-case Latin-1 texts.
_SPLIT_WORDS = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
_SPACE, _DIGIT = 0, 1
#: White space, digits, letters and other characters of Latin-1.
_KIND = np.array([_SPACE if c in "\t\n\v\f\r \x85\xa0" else _DIGIT if c.isnumeric() else 2 if c.isalpha() else 3
                  for c in map(chr, range(256))], np.uint8)
#: New pieces are encoded in lines of so many, and so many lines at once.
_LINE = 64
_LOW = np.uint64(0xFFFFFFFF)
PLAIN_BLOCKS = "part int, first long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, payload binary"
BLOCKS = f"{PLAIN_BLOCKS}, checkpoints binary, crc32 long"


@dataclass(frozen=True)
class Frequencies:
    """Scaled frequency of each token id and the sum of those before it."""

    count: np.ndarray
    start: np.ndarray

    @classmethod
    def scaled(cls, counts: np.ndarray) -> Frequencies:
        """Scale counts to the fixed total; every id that occurs keeps at least 1."""
        total = 1 << SCALE_BITS
        seen = counts > 0
        if not seen.any():
            return cls(np.zeros(len(counts), np.uint64), np.zeros(len(counts), np.uint64))
        scaled = np.where(seen, np.maximum(counts * (total - seen.sum()) // counts.sum(), 0) + 1, 0).astype(np.int64)
        scaled[scaled.argmax()] += total - scaled.sum()
        return cls(scaled.astype(np.uint64), (np.cumsum(scaled) - scaled).astype(np.uint64))


def encode_block(ids: np.ndarray, table: Frequencies) -> tuple[bytes, bytes]:
    """(payload, checkpoints) of the ids; they are coded from the last to the first."""
    steps = -(-len(ids) // LANES)
    grid = np.full(steps * LANES, ids[0] if len(ids) else 0, np.int64)
    grid[:len(ids)] = ids
    grid = grid.reshape(steps, LANES)
    state, words, size, marks = np.full(LANES, 1 << 32, np.uint64), [], 0, []
    counts, starts = table.count[grid], table.start[grid]
    for step in range(steps - 1, -1, -1):
        count, start = counts[step], starts[step]
        full = state >> np.uint64(64 - SCALE_BITS) >= count
        if full.any():
            words.append((state[full] & _LOW).astype(np.uint32)[::-1])
            size += len(words[-1])
            state[full] >>= np.uint64(32)
        # The remainder is state - state // count * count; this divides only once.
        state = state // count * (np.uint64(1 << SCALE_BITS) - count) + state + start
        if step % CHECKPOINT == 0:
            marks.append((size, state.copy()))
    # The decoder reads backwards from the last word, so the stream is stored in reading order.
    payload = np.concatenate(words)[::-1] if words else np.zeros(0, np.uint32)
    table_rows = b"".join(np.uint64(size - at).tobytes() + kept.tobytes() for at, kept in reversed(marks))
    return payload.astype("<u4").tobytes(), table_rows


def decode_block(payload: bytes, checkpoints: bytes, n_tokens: int, table: Frequencies, symbols: np.ndarray,
                 first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids ``first:last`` of a block, read from the checkpoint before ``first``."""
    last = n_tokens if last is None else min(last, n_tokens)
    if first >= last:
        return np.zeros(0, np.int64)
    mark = first // (LANES * CHECKPOINT)
    row = np.frombuffer(checkpoints, "<u8").reshape(-1, LANES + 1)[mark]
    stream, at, state = np.frombuffer(payload, "<u4"), int(row[0]), row[1:].copy()
    steps, mask = [], np.uint64((1 << SCALE_BITS) - 1)
    for _ in range(mark * CHECKPOINT, -(-last // LANES)):
        slot = state & mask
        found = symbols[slot]
        state = table.count[found] * (state >> np.uint64(SCALE_BITS)) + slot - table.start[found]
        low = np.flatnonzero(state < np.uint64(1 << 32))
        state[low] = state[low] << np.uint64(32) | stream[at:at + len(low)]
        at += len(low)
        steps.append(found)
    begin = mark * CHECKPOINT * LANES
    return np.concatenate(steps)[first - begin:last - begin]


def symbol_table(table: Frequencies) -> np.ndarray:
    """The token id of each slot of the scaled range."""
    return np.repeat(np.arange(len(table.count)), table.count.astype(np.int64))


def _latin_pieces(words: pa.StringArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of Latin-1 words in lower case, one byte a character, and how many each word has."""
    offsets, data = text_buffers(words)
    data = data[offsets[0]:offsets[-1]]
    codes = np.frombuffer(data.tobytes().decode().lower().encode("latin-1"), np.uint8)
    heads = np.append(0, np.cumsum(data & 0xC0 != 0x80))[offsets - offsets[0]]
    kind, after = _KIND[codes], np.append(codes, [0, 0])
    head, cut = np.zeros((2, len(codes) + 3), bool)
    head[heads] = True
    cut[:len(codes)] = kind == _DIGIT
    cut[1:len(codes)] |= kind[1:] != kind[:-1]
    cut |= head
    # 's, 't, 'm, 'd, 're, 've and 'll are pieces if no other mark stands before them.
    quotes = np.flatnonzero(cut[:len(codes)] & (codes == ord("'")))
    quotes = quotes[~head[quotes + 1]]
    one, two = after[quotes + 1], after[quotes + 1].astype(np.int32) << 8 | after[quotes + 2]
    short = np.isin(one, list(b"stmd"))
    long = np.isin(two, [int.from_bytes(end) for end in (b"re", b"ve", b"ll")]) & ~head[quotes + 2]
    cut[quotes[short | long] + 1] = False
    cut[quotes[short] + 2] = cut[quotes[long] + 3] = True
    bounds = np.flatnonzero(cut[:len(codes) + 1]).astype(np.int32)
    full = kind[bounds[:-1]] != _SPACE
    pieces = pa.BinaryArray.from_buffers(pa.binary(), len(full), [None, pa.py_buffer(bounds), pa.py_buffer(codes)])
    return pieces.filter(pa.array(full)).dictionary_encode(), np.diff(np.append(0, np.cumsum(full))[np.searchsorted(bounds, heads)])


class _Lines:
    """Encodes many pieces without white space in one line; the last token of each piece tells where it ends."""

    def __init__(self, parts: dict):
        self.tokenizer = Tokenizer.from_str(json.dumps(parts | {
            "normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": [], "post_processor": None}))
        vocabulary, end = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"]
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(end)]] = True
        # The tokenizer's vocabulary writes each byte as one visible character.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.letters = np.zeros(256, "<u4")
        self.letters[plain] = plain
        self.letters[self.letters == 0] = np.arange(256, 512 - len(plain))
        self.complete = all(chr(letter) + end in vocabulary for letter in self.letters)
        self.letters[ord(" ")] = ord(" ")

    def encode(self, pieces: list[str]) -> list[bytes]:
        lines = [self.letters[np.frombuffer(" ".join(pieces[at:at + _LINE]).encode(), np.uint8)].tobytes().decode("utf-32-le")
                 for at in range(0, len(pieces), _LINE)]
        # The library's results take far more memory than the ids, so only a few lines are held at once.
        found = chain.from_iterable(self.tokenizer.encode_batch_fast(lines[at:at + _LINE], add_special_tokens=False)
                                    for at in range(0, len(lines), _LINE))
        ids = np.fromiter(chain.from_iterable(line.ids for line in found), "<u4")
        ends, data = (4 * np.flatnonzero(self.last[ids]) + 4).tolist(), ids.tobytes()
        return [data[start:end] for start, end in zip([0, *ends], ends)]


class _Encoder:
    """Ids of texts with the end id, by a tokenizer that drops white space, so words stand for themselves.

    Many words differ only in case and punctuation. If the tokenizer folds case
    and splits as ``_latin_pieces`` does, words of Latin-1 characters are folded
    and split here, and the library encodes each piece once. It gets all other
    words whole, marked by a line feed before them.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.whole = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.kept_whole, self.lines = "", None
        if parts["normalizer"] == _FOLD_CASE and parts["pre_tokenizer"] == _SPLIT_WORDS and parts["model"].get("end_of_word_suffix"):
            lines = _Lines(parts)
            if lines.complete:
                self.lines = lines
                self.kept_whole = "|".join([r"[^\x00-\x{FF}]", *(re.escape(token["content"]) for token in parts["added_tokens"])])
        self.known = KnownPieces(self._encode)

    def _pieces(self, words: pa.StringArray) -> Split:
        whole = pc.match_substring_regex(words, self.kept_whole)
        latin, counts = _latin_pieces(words.filter(pc.invert(whole)))
        pieces = b"\n".join(latin.dictionary.to_numpy(zero_copy_only=False)).decode("latin-1").split("\n") if len(latin) else []
        others = [f"\n{word}" for word in words.filter(whole).to_pylist()]
        whole = whole.to_numpy(zero_copy_only=False)
        until = np.ones(len(words), np.int64)
        until[~whole] = counts
        until = np.cumsum(until)
        places = np.zeros(len(latin) + len(others), np.int64)
        alone = np.zeros(len(places), bool)
        alone[until[whole] - 1] = True
        places[~alone] = latin.indices.to_numpy()
        places[alone] = np.arange(len(pieces), len(pieces) + len(others))
        return Split(pieces + others, places, until)

    def _encode(self, pieces: list[str]) -> list[bytes]:
        # Words kept whole come last.
        latin = next((at for at, piece in enumerate(pieces) if piece[0] == "\n"), len(pieces))
        coded = self.lines.encode(pieces[:latin]) if latin else []
        found = self.whole.encode_batch_fast(pieces[latin:], add_special_tokens=False) if latin < len(pieces) else []
        return coded + [np.array(word.ids, "<u4").tobytes() for word in found]

    def tokens(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text with the end id, as little-endian 32-bit integers."""
        for run in text_ids(texts, self._pieces, self.known):
            ends = run.offsets.to_numpy().astype(np.int64)
            ids = np.insert(run.values.to_numpy(), ends[1:], END).astype("<u4").tobytes()
            bounds = (4 * (ends + np.arange(len(ends)))).tolist()
            yield from (ids[a:b] for a, b in zip(bounds, bounds[1:]))


@lru_cache(maxsize=1)
def _kept_encoder(definition: str) -> _Encoder:
    """The encoder of this Python worker, with the pieces it has met, kept from task to task."""
    return _Encoder(definition)


def _plain_blocks(definition: str):
    """Tokenize sorted documents into blocks whose payload is the plain ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _kept_encoder(definition)
        first, held, ids, texts, part = 0, 0, [], [], 0
        for batch in batches:
            part = batch.column("part")[0].as_py() if batch.num_rows else part
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), encoder.tokens(batch.column("text"))):
                ids.append(doc_id)
                texts.append(text)
                held += len(text) // 4
                if held >= BLOCK_TOKENS:
                    yield _block(part, first, ids, texts)
                    first, held, ids, texts = first + held, 0, [], []
        if ids:
            yield _block(part, first, ids, texts)
    return run


def _block(part: int, first: int, ids: list, texts: list[bytes]) -> pa.RecordBatch:
    tokens = [len(text) // 4 for text in texts]
    row = [part, first, sum(tokens), ids, tokens, b"".join(texts)]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], _names(PLAIN_BLOCKS))


def _names(columns: str) -> list[str]:
    return [column.split()[0] for column in columns.split(", ")]


def token_counts(blocks: DataFrame, size: int) -> np.ndarray:
    """How often each token id occurs in all plain blocks: one number per id of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for payload in batch.column("payload"):
                counts += np.bincount(np.frombuffer(payload.as_buffer(), "<u4"), minlength=size)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["token", "n"])

    counts = np.zeros(size, np.int64)
    for row in blocks.select("payload").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():
        counts[row.token] = row.n
    return counts


def write_token_files(docs: DataFrame, path: str, definition: str) -> Frequencies:
    """Write the ids of all texts in ascending ``doc_id`` order (NULL first) as coded blocks under ``path``.

    ``definition`` is the tokenizer's JSON text. NULL and empty texts are just
    the end id. Repeated rows are written as often as they occur, ordered by
    text. Returns the shared frequency table, whose size is the vocabulary's.

    The table needs the counts of all texts before the first block can be
    coded, so plain blocks are written to the checkpoint folder in between and
    each text is tokenized once.
    """
    spark = docs.sparkSession
    size = Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True)
    tasks = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    between = f"{checkpoint_dir(spark)}/plain-tokens-{os.urandom(8).hex()}"
    (tasks.withColumn("part", F.spark_partition_id()).mapInArrow(_plain_blocks(definition), PLAIN_BLOCKS)
     .write.option("compression", "zstd").parquet(between))
    plain = spark.read.schema(PLAIN_BLOCKS).parquet(between)
    table = Frequencies.scaled(token_counts(plain, size))
    shared = spark.sparkContext.broadcast(table)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                ids = np.frombuffer(row.column("payload")[0].as_buffer(), "<u4")
                payload, checkpoints = encode_block(ids.astype(np.int64), shared.value)
                coded = [pa.array([payload], pa.binary()), pa.array([checkpoints], pa.binary()), pa.array([zlib.crc32(payload)], pa.int64())]
                yield pa.RecordBatch.from_arrays([*row.columns[:-1], *coded], _names(BLOCKS))

    plain.mapInArrow(encode, BLOCKS).write.parquet(path)
    return table


def read_token_files(spark: SparkSession, path: str, table: Frequencies) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document, decoded from the files.

    ``start`` is the number of ids before the document. A block whose checksum
    does not match raises an error.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row per file part, so the running sum is over a short table.
    parts = written(blocks.groupBy("part").agg(F.sum("n_tokens").alias("words"))
                    .withColumn("before", F.sum("words").over(Window.orderBy("part")) - F.col("words")).select("part", "before"))
    shared = spark.sparkContext.broadcast(table)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = symbol_table(shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                if zlib.crc32(row["payload"]) != row["crc32"]:
                    raise ValueError(f"damaged block at token {row['first']} of part {row['part']}")
                ids = decode_block(row["payload"], row["checkpoints"], row["n_tokens"], shared.value, symbols)
                ends = np.cumsum([0, *row["doc_tokens"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["before"] + row["first"] + ends[:-1]),
                     pa.array(np.diff(ends)),
                     pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(parts, "part").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files in the checkpoint folder and describe what is read back."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    path = f"{checkpoint_dir(spark)}/tokens-{os.urandom(8).hex()}"
    table = write_token_files(docs, path, definition)
    return read_token_files(spark, path, table).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
