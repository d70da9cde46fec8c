"""Token ids of many texts at once: each different word of a batch is looked up only once.

Texts are cut into words, words into the pieces that a tokenizer encodes by
themselves, and the ids of recent pieces are remembered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from trendcast.llm.words import chunks, text_buffers

#: Pieces remembered in each of the two generations.
_KNOWN = 200_000
#: Longer pieces are rare and seldom come back.
_LONGEST_KNOWN = 64
#: Bytes of text whose words are looked up together.
_TOGETHER = 4 << 20
#: Bytes with which white space can begin in UTF-8.
_MAYBE_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])


class KnownPieces:
    """Token ids of pieces as little-endian 32-bit integers; new pieces are encoded in one call.

    When a generation is full, what was not used for as long as it took to fill is dropped.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that all differ."""
        found = list(map(self.recent.get, pieces))
        missing = [at for at, ids in enumerate(found) if ids is None]
        if len(self.recent) + len(missing) > _KNOWN and self.recent:
            self.recent, self.older = {}, self.recent
        new = []
        for at in missing:
            ids = self.older.pop(pieces[at], None)
            if ids is None:
                new.append(at)
            else:
                found[at] = self.recent[pieces[at]] = ids
        for at, ids in zip(new, self.encode([pieces[at] for at in new]) if new else [], strict=True):
            found[at] = ids
            if len(pieces[at]) <= _LONGEST_KNOWN:
                self.recent[pieces[at]] = ids
        return found


def _words(bounds: np.ndarray, data: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words, each with the space before it, and how many stand before each text and in all.

    A word begins at a space that no white space follows, so runs of white
    space stay together.
    """
    begins = np.zeros(len(data) + 1, bool)
    begins[:-2] = (data[:-1] == 32) & ~_MAYBE_SPACE[data[1:]]
    begins[bounds] = True
    cuts = np.flatnonzero(begins).astype(np.int32)
    words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
    return words.dictionary_encode(), np.searchsorted(cuts, bounds)


@dataclass
class Split:
    """Words cut into pieces: the different pieces, the place there of each word's pieces in turn, and where each word's end."""

    pieces: list[str]
    places: np.ndarray
    until: np.ndarray


def split_each(find: Callable[[str], list[str]]) -> Callable[[pa.StringArray], Split]:
    """A split for ``text_ids`` from a function that gives the pieces of one word."""
    def split(words: pa.StringArray) -> Split:
        found = list(map(find, words.to_numpy(zero_copy_only=False)))
        pieces = pa.array(chain.from_iterable(found), pa.string()).dictionary_encode()
        return Split(pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces.indices.to_numpy(),
                     np.cumsum(list(map(len, found)), dtype=np.int64))
    return split


def text_ids(texts: pa.Array, split: Callable[[pa.StringArray], Split], known: KnownPieces) -> Iterator[pa.ListArray]:
    """Token ids of every text, NULL and empty texts having none, in one array per run of texts.

    ``split`` cuts all words into pieces; cutting a text where its words begin
    must not change its ids.
    """
    offsets, data = text_buffers(texts)
    for first, last in chunks(offsets, _TOGETHER):
        words, before = _words(offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]])
        found = split(words.dictionary)
        _, ends, coded = pa.array(known.ids(found.pieces), pa.large_binary()).take(pa.array(found.places)).buffers()
        ends = np.frombuffer(ends, np.int64)[np.append(0, found.until)]
        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(found.until), [None, pa.py_buffer(ends), coded])
        _, places, values = ids.take(words.indices).buffers()
        starts = np.frombuffer(places, np.int64)[before] // 4
        yield pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)),
                                       pa.Array.from_buffers(pa.int32(), int(starts[-1]), [None, values]))
