"""The languages of a text and their shares, by expectation-maximisation over its words.

Each language has the frequencies of byte trigrams in the words of labelled
documents. A text is a mixture: each word belongs to one language, whose shares
are estimated by expectation-maximisation. Sets of one, two and more languages
are compared by their likelihood less a penalty for each further language, so a
few foreign words or a licence line do not make a text bilingual.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendcast.llm.rows import with_text_columns
from trendcast.llm.words import Words, mix, text_buffers, words

#: The most documents of each language that a model learns from, and the longest text among them.
SAMPLE_PER_LANGUAGE = 1000
SAMPLE_MAX_CHARS = 20_000
BINS = 1 << 16
#: A further language must raise the log likelihood by this times the logarithm of the number of words.
PENALTY = 3.0
#: No word counts for more than this, in log likelihood, against any language: it may be a name.
STRAY = 7.0
STEPS = 8
UNKNOWN = "und"
LANGUAGES = "languages array<struct<lang: string, share: double>>, certainty double"
_MAYBE_LETTER = re.compile(r"[^\W\d_]")
# ASCII letters in lower case, bytes of other characters as they are, blanks for the rest.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """Per language its name, share of the labelled documents, and log frequency of each trigram bin."""

    names: tuple[str, ...]
    priors: np.ndarray
    trigrams: np.ndarray


def letter_words(texts: pa.Array) -> pa.Array:
    """The texts with everything but letters blanked out."""
    bounds, data = text_buffers(texts)
    offsets = pa.py_buffer((bounds - bounds[0]).astype(np.int32).tobytes())
    letters = _LETTERS[data[bounds[0]:bounds[-1]]]
    return pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, pa.py_buffer(letters.tobytes())])


def _trigrams(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bin of the trigram around each byte of each word, and the bounds of the words among them.

    A blank stands before and after each word, whatever stood there.
    """
    lengths = found.ends - found.starts
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(bounds[-1]) + np.repeat(found.starts - bounds[:-1], lengths)
    letters = found.data[at].astype(np.uint64)
    before, after = np.roll(letters, 1), np.roll(letters, -1)
    before[bounds[:-1]], after[bounds[1:] - 1] = 32, 32
    return (mix(before << np.uint64(16) | letters << np.uint64(8) | after) % np.uint64(BINS)).astype(np.int64), bounds


def fit_languages(texts: list[str], labels: list[str], counts: dict[str, int]) -> LanguageModel:
    """Trigram frequencies per language of the texts; ``counts`` are all labelled documents of each language."""
    names = sorted(set(labels))
    seen = np.full((len(names), BINS), 0.5)
    for i, name in enumerate(names):
        for found in words(letter_words(pa.array([t for t, label in zip(texts, labels) if label == name]))):
            if len(found.starts):
                seen[i] += np.bincount(_trigrams(found)[0], minlength=BINS)
    priors = np.array([counts[name] for name in names], float)
    return LanguageModel(tuple(names), priors / max(priors.sum(), 1), np.log(seen / seen.sum(axis=1, keepdims=True)).astype(np.float32))


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums within each pair of ``bounds``, each computed from its own rows alone."""
    sums, full = np.zeros((len(bounds) - 1, values.shape[1])), bounds[:-1] < bounds[1:]
    if full.any():
        sums[full] = np.add.reduceat(values, bounds[:-1][full], axis=0)
    return sums


def mixtures(likelihood: np.ndarray, bounds: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Per text the share of each language, 0 for those outside the chosen set.

    ``likelihood`` holds the log likelihood of each word in each language, the
    words of text ``i`` being rows ``bounds[i]:bounds[i + 1]``. The shares act as
    if one word of the labelled documents had been added to each text.
    """
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    top = likelihood.max(axis=1, keepdims=True)
    chance = np.exp(likelihood - top)

    def estimate(shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        allowed = (shares > 0) * priors
        for _ in range(steps):
            part = shares[owner] * chance
            part /= part.sum(axis=1, keepdims=True) + 1e-300
            shares = _per_text(part, bounds) + allowed
            shares /= shares.sum(axis=1, keepdims=True)
        fit = np.log((shares[owner] * chance).sum(axis=1) + 1e-300)
        return shares, _per_text(fit[:, None], bounds)[:, 0]

    # A single language needs no estimate: its likelihood is that of all words together.
    alone = _per_text(likelihood - top, bounds) + np.log(priors)
    best = np.zeros((len(counts), len(priors)))
    best[np.arange(len(counts)), alone.argmax(axis=1)] = 1
    score = (alone - np.log(priors)).max(axis=1)
    mixed, _ = estimate(np.tile(priors, (len(counts), 1)), STEPS)
    order = np.argsort(-mixed, axis=1, kind="stable")
    for size in range(2, len(priors) + 1):
        within = np.zeros_like(mixed)
        np.put_along_axis(within, order[:, :size], np.take_along_axis(mixed, order[:, :size], axis=1), axis=1)
        shares, fit = estimate(within / within.sum(axis=1, keepdims=True), STEPS)
        fit -= PENALTY * (size - 1) * np.log(counts + 1)
        better = fit > score
        if not better.any():
            break
        best[better], score[better] = shares[better], fit[better]
    return best


def _certainty(likelihood: np.ndarray, bounds: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Per text, the probability of each language if the text had only one."""
    alone = _per_text(likelihood, bounds) + np.log(priors)
    chance = np.exp(alone - alone.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def _has_letter(text: str | None) -> bool:
    return any(m[0].isalpha() for m in _MAYBE_LETTER.finditer(text or ""))


def _identifier(model: LanguageModel):
    def run(texts: pa.Array) -> list[pa.Array]:
        found_languages, certainty = [], np.zeros(len(texts))
        lettered = np.fromiter(map(_has_letter, texts.to_pylist()), bool, len(texts))
        if not model.names:
            lettered[:] = False
        for found in words(letter_words(texts)):
            here = lettered[found.first:found.first + len(found.counts)]
            if not here.any():
                found_languages += [[]] * len(here)
                continue
            bins, ends = _trigrams(found)
            likelihood = np.empty((len(found.starts), len(model.names)))
            for i, frequency in enumerate(model.trigrams):
                likelihood[:, i] = np.add.reduceat(frequency[bins], ends[:-1], dtype=np.float64)
            likelihood = np.maximum(likelihood, likelihood.max(axis=1, keepdims=True) - STRAY)
            shares = mixtures(likelihood, found.bounds, model.priors)
            sure = _certainty(likelihood, found.bounds, model.priors)
            certainty[found.first:found.first + len(here)] = sure[np.arange(len(here)), shares.argmax(axis=1)] * here
            for row, known in zip(shares, here):
                ranked = np.argsort(-row, kind="stable") if known else []
                found_languages.append([{"lang": model.names[i], "share": float(row[i])} for i in ranked if row[i] > 0])
        kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
        return [pa.array(found_languages, kind), pa.array(certainty)]
    return run


def held_out(id_column: str):
    """True for the third of the documents that no language model learns from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, max_chars: int = SAMPLE_MAX_CHARS) -> LanguageModel:
    """A model from at most ``per_language`` documents of each ``lang``, chosen by a hash of their id.

    Documents without an id, a text or a language, and the held-out third, are
    left out. Only the chosen texts reach the driver.
    """
    usable = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").isNotNull()
                         & ~held_out("doc_id")).select("doc_id", "lang", "text")
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    short = usable.filter(F.char_length("text") <= max_chars)
    # Only documents whose hash may be among the lowest are put in order: a few thousand per language.
    place = F.xxhash64("doc_id") / 2.0 ** 64 + 0.5
    likely = F.lit(False)
    for lang, n in counts.items():
        likely = likely | ((F.col("lang") == lang) & (place <= 4 * per_language / n))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id"))
    chosen = short.filter(likely).select("doc_id", "lang").withColumn("_nth", nth).filter(F.col("_nth") <= per_language)
    # At most ``per_language`` ids for each language.
    rows = short.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi").collect()
    rows.sort(key=lambda r: (r.doc_id, r.lang, r.text))
    return fit_languages([r.text for r in rows], [r.lang for r in rows], counts)


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """(row, languages, certainty): the languages of every whole text, the largest share first.

    ``certainty`` is the probability of the first language against each other
    one. NULL texts and texts without a letter have no languages and certainty
    0, as has every text under a model without languages. Equal texts get equal
    results; other columns are only carried.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(docs, text_column, lambda: _identifier(shared.value), LANGUAGES, keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its main language, and how sure that is (its share times its certainty)."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    main = F.get("languages", F.lit(0))
    return identify_languages(docs, train_languages(docs), keep=["doc_id"]).select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), F.coalesce(main["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(main["share"] * F.col("certainty"), F.lit(0.0)).alias("score"),
        F.transform("languages", lambda x: x["lang"]).alias("languages"))
