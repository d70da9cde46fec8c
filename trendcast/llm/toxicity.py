"""Toxic documents, told apart by how well two zstandard dictionaries compress them.

One dictionary is trained on ordinary text, one on the words that stand out in
toxic text. A window is one word in lower case behind a mark, so that a word
starting like a toxic one compresses to a single reference. The difference of
its two compressed lengths is its gain; a calibrated logistic model turns the
numbers of windows above each gain threshold into a probability.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.llm.labelled import fit_logistic, held_out, labelled_sample, sigmoid
from trendcast.llm.rows import with_text_columns

MARK = "\x01\x02\x03\x04"
#: The compressor looks for no match in the last bytes of a window, so each ends in these.
TAIL = MARK + "0123456789"
GAINS = range(2, 14)
ORDINARY_BYTES, TOXIC_BYTES = 65_536, 4_096
STEM_LENGTHS = range(3, 9)
LEVEL = 12
_WORD = re.compile(r"[^\W\d_]+")
_CACHE = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=64, dict_size=len(content), min_match=4, write_checksum=False, write_content_size=False,
        write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


class _Gains(dict):
    """Gain of each word, computed at first use."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        super().__init__()
        self.ordinary, self.toxic = _compressor(ordinary), _compressor(toxic)

    def __missing__(self, word: str) -> int:
        window = (MARK + word + TAIL).encode()
        gain = min(max(len(self.ordinary.compress(window)) - len(self.toxic.compress(window)), 0), GAINS.stop)
        if len(self) > _CACHE:
            self.clear()
        self[word] = gain
        return gain

    def features(self, text: str) -> np.ndarray:
        """Per threshold, the (damped) number of words with at least that gain."""
        found = np.fromiter(map(self.__getitem__, _WORD.findall(text.lower())), np.int64)
        at_least = np.bincount(found, minlength=GAINS.stop + 1)[::-1].cumsum()[::-1]
        return np.minimum(np.log1p(at_least[GAINS.start:GAINS.stop]), 2)


def _standing_out(texts: list[str], labels: np.ndarray, ratio: float = 15, share: float = 0.01) -> Counter:
    """Words of toxic texts with a beginning that is ``ratio`` times as frequent there as elsewhere."""
    def stems(word: str) -> list[str]:
        return [word[:n] for n in STEM_LENGTHS if n <= len(word)]

    within = (Counter(), Counter())
    for text, label in zip(texts, labels):
        within[int(label)].update({s for w in set(_WORD.findall(text.lower())) for s in stems(w)})
    n_toxic, n_other = labels.sum(), (1 - labels).sum()
    telling = {s for s, n in within[1].items()
               if n >= max(3, share * n_toxic) and n / n_toxic > ratio * (within[0][s] + 1) / (n_other + 1)}
    return Counter(w for text, label in zip(texts, labels) if label
                   for w in _WORD.findall(text.lower()) if not telling.isdisjoint(stems(w)))


def _dictionary(counts: Counter, size: int, most: int) -> bytes:
    """A dictionary trained on marked words, each as often as it was seen, ``most`` times at most."""
    marked = np.array([(MARK + w).encode() for w, n in sorted(counts.items()) for _ in range(min(n, most))], object)
    np.random.default_rng(0).shuffle(marked)
    samples = [b"".join(marked[i:i + 8]) for i in range(0, len(marked), 8)]
    if sum(map(len, samples)) < 4 * size or len(samples) < 16:
        return b"".join(sorted(set(marked)))[:size] or MARK.encode() * 2  # too little text to train on
    return zstandard.train_dictionary(size, samples).as_bytes()


def fit_toxicity(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Train both dictionaries and the calibration. Without toxic examples every score is low."""
    ordinary = Counter(w for text, label in zip(texts, labels) if not label for w in _WORD.findall(text.lower()))
    contents = (_dictionary(Counter(dict(ordinary.most_common(20_000))), ORDINARY_BYTES, 50),
                _dictionary(_standing_out(texts, labels) if labels.any() else Counter(), TOXIC_BYTES, 20))
    gains = _Gains(*contents)
    features = np.array([gains.features(t) for t in texts]).reshape(-1, len(GAINS))
    return ToxicityModel(*contents, tuple(fit_logistic(features, labels)))


def _scorer(model: ToxicityModel):
    gains, weights = _Gains(model.ordinary, model.toxic), np.array(model.weights)

    def run(texts: pa.Array) -> list[pa.Array]:
        features = np.array([gains.features(t.as_py() or "") for t in texts])
        return [pa.array(sigmoid(features @ weights[:-1] + weights[-1]))]
    return run


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from a bounded sample of labelled documents (see ``labelled_sample``)."""
    return fit_toxicity(*labelled_sample(docs, labels, "toxic"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """(row, score): every document with the probability that it is toxic, from its whole text.

    NULL, empty and wordless texts get the score of a text without any sign of
    toxicity. Equal texts get equal scores; other columns are only carried.
    """
    return with_text_columns(docs, text_column, lambda: _scorer(model), "score double", keep)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents scored at ``threshold`` or more."""
    return score_toxicity(docs, train_toxicity(docs, labels)).filter(F.col("score") < threshold).select("row.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score, its verdict and whether it was held out of training."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    model = train_toxicity(docs, spark.read.parquet(os.path.join(data_dir, "labels.parquet")))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
