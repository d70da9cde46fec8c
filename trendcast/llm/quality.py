"""Quality rules: simple counts per document, and a classifier trained on labelled documents.

The classifier is a logistic regression on hashed word and character n-grams
(single words, and runs of three bytes), each averaged over the document. Its
scores are calibrated on documents that the weights were not fitted to, and
compared with a fixed threshold.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.llm.labelled import fit_logistic, labelled_sample, sigmoid
from trendcast.llm.rows import with_text_columns
from trendcast.llm.words import Words, mix, shingles, words

BINS = 1 << 17
THRESHOLD = 0.5
MIN_WORDS = 20
MAX_REPEATED = 30
REPEAT_WINDOW = 8
EPOCHS = 200
STEP = 20.0
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BLANKS = " \t\n\v\f\r"
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean")


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    scale: float
    shift: float


def _per_text(found: Words, at: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values ``at`` within each pair of ``bounds``, each computed from its own values alone."""
    kind = np.float64 if at.dtype.kind == "f" else np.int64
    sums, full = np.zeros(len(bounds) - 1, kind), bounds[:-1] < bounds[1:]
    if full.any():
        sums[full] = np.add.reduceat(at[:bounds[-1]], bounds[:-1][full], dtype=kind)
    return sums


def _features(found: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """(bins, text bounds) of the words and of the byte triples; zeros follow the last byte of a text."""
    data = found.data.astype(np.uint64)
    last = found.text_bounds[1:][np.diff(found.text_bounds) > 0] - 1
    second = np.roll(data, -1)
    second[last] = 0
    third = np.roll(second, -1)
    third[last] = 0
    triples = data << np.uint64(16) | second << np.uint64(8) | third
    return [((found.hashes() % np.uint64(BINS)).astype(np.int64), found.bounds),
            ((mix(triples) % np.uint64(BINS)).astype(np.int64) + BINS, found.text_bounds)]


def _margins(found: Words, weights: np.ndarray) -> np.ndarray:
    return sum(_per_text(found, weights[bins], bounds) / np.maximum(np.diff(bounds), 1) for bins, bounds in _features(found))


def fit_quality(texts: list[str], labels: np.ndarray) -> QualityModel:
    """Fit the weights to four fifths of the texts and the calibration to the rest.

    Without both classes among them, every document scores as good.
    """
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(2 * BINS), 0.0, 1.0)
    fitted = np.arange(len(texts)) % 5 > 0
    rows, columns, values, first = [], [], [], 0
    for found in words(pa.array(texts)):
        n = len(found.counts)
        for bins, bounds in _features(found):
            lengths = np.diff(bounds)
            owner = np.repeat(np.arange(n), lengths)
            cell, count = np.unique(owner * 2 * BINS + bins, return_counts=True)
            rows.append(first + cell // (2 * BINS))
            columns.append(cell % (2 * BINS))
            values.append(count / lengths[cell // (2 * BINS)])
        first += n
    row, column, value = map(np.concatenate, (rows, columns, values))
    weights, squares = np.zeros(2 * BINS), 0.0
    share = np.where(labels == 1, 0.5 / labels[fitted].sum(), 0.5 / (1 - labels[fitted]).sum()) * fitted
    for _ in range(EPOCHS):  # gradient steps over the whole sample; both classes weigh the same
        chance = sigmoid(np.bincount(row, weights[column] * value, len(texts)))
        slope = np.bincount(column, ((chance - labels) * share)[row] * value, 2 * BINS)
        squares += slope @ slope  # one step size for all bins, so that rare bins stay small
        weights -= STEP * slope / np.sqrt(squares + 1e-12)
    margin = np.bincount(row, weights[column] * value, len(texts))
    rest = ~fitted if len(set(labels[~fitted])) == 2 else fitted
    spread = margin[rest].std() + 1e-12  # the penalty on the scale must not depend on the margins' unit
    scale, shift = fit_logistic(margin[rest, None] / spread, labels[rest])
    return QualityModel(weights.astype(np.float32), float(scale / spread), float(shift))


def _repeated_words(found: Words) -> np.ndarray:
    """Per text, the words inside a window of words that occurs twice or more in it."""
    starts, hashes = shingles(found.hashes(), found.bounds, REPEAT_WINDOW)
    owner = found.owners()[starts]
    order = np.lexsort((hashes, owner))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    steps = np.zeros(len(found.starts) + 1, np.int64)
    np.add.at(steps, starts[order[twice]], 1)
    np.add.at(steps, starts[order[twice]] + REPEAT_WINDOW, -1)
    return _per_text(found, steps[:-1].cumsum() > 0, found.bounds)


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def _judge(model: QualityModel):
    def run(texts: pa.Array) -> list[pa.Array]:
        parts = []
        for found in words(texts):
            counts, repeated = found.counts, _repeated_words(found)
            letters = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
            score = sigmoid(model.scale * _margins(found, model.weights) + model.shift)
            failed = (counts < MIN_WORDS) | (100 * repeated > MAX_REPEATED * counts)
            parts.append((counts, _per_text(found, letters[found.ends] - letters[found.starts], found.bounds),
                          _per_text(found, _SYMBOLS[found.data], found.text_bounds), repeated, failed,
                          ~failed & (score >= THRESHOLD)))
        n_words, chars, symbols, repeated, failed, kept = map(np.concatenate, zip(*parts))
        lines = [_repeated_lines(text.as_py()) for text in texts]
        return [pa.array(x) for x in (n_words, chars, symbols, np.array(lines, np.int64), repeated, failed, kept)]
    return run


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from a bounded sample of labelled documents (see ``labelled_sample``)."""
    return fit_quality(*labelled_sample(docs, labels, "quality"))


def judge_quality(docs: DataFrame, model: QualityModel, text_column: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """(row, measures): the counts of every whole text, whether it breaks a rule, and whether to keep it.

    A document fails with fewer than ``MIN_WORDS`` words or with more than
    ``MAX_REPEATED`` percent of its words in repeated windows; so NULL, empty and
    wordless texts fail. The classifier decides about the others. Repeated rows
    get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, text_column, lambda: _judge(shared.value), MEASURES, keep)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality measures and verdict."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    model = train_quality(docs, spark.read.parquet(os.path.join(data_dir, "labels.parquet")))
    return judge_quality(docs, model, keep=["doc_id"]).select("row.doc_id", *(F.col(c.split()[0]) for c in MEASURES.split(", ")))
