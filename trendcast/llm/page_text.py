"""Main text of web pages: a recurrent network labels each block of a page.

A page is cut into blocks, the runs of text between block-level tags. A block's
vector holds its tag path (names, roles, ids and class words of the elements
around it) and its words, both hashed. A bidirectional LSTM in numpy reads the
blocks of the whole page, so a block is judged in the context of all others.

The network learns from pages of the table itself: their articles and other
parts are set in many layouts whose labels are known, since the layouts are
made here. That way it also meets parts that the given pages lack, such as
sidebars and reader comments.
"""

from __future__ import annotations

import html
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.llm.labelled import sigmoid
from trendcast.llm.rows import with_text_columns

#: Pages that the network learns from, chosen by a hash of their text, and the longest among them.
SAMPLE_PAGES = 300
SAMPLE_MAX_CHARS = 20_000
PATH_BINS, WORD_BINS, HIDDEN = 512, 16, 16
STEPS, BATCH = 400, 24
_BATCH_BLOCKS = 10_000

#: A tag none of whose attributes holds "<", and any tag.
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/><]*+)((?:\"[^\"<]*+\"|'[^'<]*+'|[^'\"><])*+)>")
_ANY_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>")
_TAG_START = re.compile(r"</?[a-zA-Z]")
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
_RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
           "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr", "img"}
_CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: A block's path holds this many of its outermost and of its innermost elements.
_OUTER, _INNER = 16, 48


@dataclass
class Block:
    path: tuple[str, ...]
    text: str
    linked: float


def _tags(page: str) -> Iterator[tuple[int, int, re.Match | None]]:
    """(start, end, tag) of each piece of markup; comments and declarations have no tag.

    Content of scripts and the like belongs to their opening tag. The time is
    linear in the page: a plain tag is read up to the next "<" at most, and
    once a tag turns out to be open to the end of the page, only plain ones count.
    """
    last, closed, at = page.rfind(">"), True, 0
    while (start := page.find("<", at)) >= 0:
        tag, at = None, start + 1
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
        elif start > last:
            continue
        elif page[start + 1] in "!?":
            at = page.index(">", start) + 1
        else:
            tag = _PLAIN_TAG.match(page, start)
            if not tag and closed and _TAG_START.match(page, start):
                tag = _ANY_TAG.match(page, start)
                closed = tag is not None
            if not tag:
                continue
            at, name = tag.end(), tag[2].lower()
            if name in _RAW and not tag[1] and not (name == "svg" and tag[3].endswith("/")):
                end = re.compile(rf"</{name}\b[^>]*+(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
        yield start, at, tag


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space made single.

    Comments, declarations and the content of scripts, styles and the like are
    markup, not text. Broken markup never raises; what is not a tag is text.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = 0

    def text(piece: str) -> None:
        nonlocal linked
        if piece:
            parts.append(piece)
            if open_tags["a"]:
                linked += len(piece)

    def close() -> None:
        nonlocal linked
        joined = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if joined:
            around = stack if len(stack) <= _OUTER + _INNER else stack[:_OUTER] + stack[-_INNER:]
            blocks.append(Block(tuple(word for _, words in around for word in words), joined, min(1, linked / len(joined))))
        parts.clear()
        linked = 0

    def leave(name: str) -> None:
        """Close the innermost open element of that name and all within it."""
        while True:
            left, _ = stack.pop()
            open_tags[left] -= 1
            if left == name:
                return

    for start, end, tag in _tags(page):
        text(page[at:start])
        at = end
        if not tag:
            continue
        name = tag[2].lower()
        if name == "br":
            text(" ")
        elif name not in _INLINE:
            close()
        if tag[1]:
            if open_tags[name]:
                leave(name)
        elif name not in _VOID | _RAW and not tag[3].endswith("/"):
            if name in _CLOSED_BY_NEXT and open_tags[name]:
                near = (left for left, _ in reversed(stack[-_INNER:]) if left == name or left not in _INLINE | _CLOSED_BY_NEXT)
                if next(near, None) == name:
                    leave(name)
            values = " ".join(v for m in _ATTRIBUTE.finditer(tag[3]) for v in m.groups()[1:] if v)
            stack.append((name, (f"<{name}>", *_NAME.findall(values.lower()))))
            open_tags[name] += 1
    text(page[at:])
    close()
    return blocks


class _Bins(dict):
    """Hash bin of each word, computed at first use."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        found = self[word] = zlib.crc32(word.encode()) % self.size
        return found


_PATHS, _WORDS = _Bins(PATH_BINS), _Bins(WORD_BINS)


def block_vector(block: Block) -> np.ndarray:
    vector = np.zeros(PATH_BINS + WORD_BINS + 2, np.float32)
    for word in block.path:
        vector[_PATHS[word]] = 1
    words = block.text.split(" ")
    counts = np.bincount([_WORDS[w] for w in words], minlength=WORD_BINS)
    vector[PATH_BINS:-2] = counts / len(words)
    vector[-2:] = block.linked, min(np.log1p(len(words)) / 5, 2)
    return vector


@dataclass
class Labeller:
    """Weights of a bidirectional LSTM with one output per block."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, inputs: int, rng: np.random.Generator) -> Labeller:
        weights = {"out": np.zeros(2 * HIDDEN), "bias": np.zeros(1)}
        for way in ("forward", "backward"):
            weights[f"{way}_in"] = rng.normal(0, 0.1, (inputs, 4 * HIDDEN))
            weights[f"{way}_state"] = rng.normal(0, 0.1, (HIDDEN, 4 * HIDDEN))
            weights[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)  # the forget gates start open
        return cls(weights)

    def _read(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each step of (steps, pages, inputs); steps outside a page leave its state at zero."""
        w, steps = self.weights, len(x)
        driven = x @ w[f"{way}_in"] + w[f"{way}_bias"]
        state = cell = np.zeros((x.shape[1], HIDDEN))
        states, trace = np.zeros((steps, x.shape[1], HIDDEN)), []
        for t in range(steps) if way == "forward" else range(steps - 1, -1, -1):
            gates = driven[t] + state @ w[f"{way}_state"]
            enter, forget, leave = (sigmoid(gates[:, i * HIDDEN:(i + 1) * HIDDEN]) for i in range(3))
            value = np.tanh(gates[:, 3 * HIDDEN:])
            before, cell_before = state, cell
            cell = (forget * cell + enter * value) * mask[t, :, None]
            state = leave * np.tanh(cell)
            states[t] = state
            trace.append((t, enter, forget, leave, value, before, cell_before, cell))
        return states, trace

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._read(way, x, mask)[0] for way in ("forward", "backward")], 2)
        return both @ self.weights["out"] + self.weights["bias"]

    def slopes(self, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over the blocks, by backpropagation through time."""
        w, read = self.weights, {way: self._read(way, x, mask) for way in ("forward", "backward")}
        both = np.concatenate([read[way][0] for way in read], 2)
        error = (sigmoid(both @ w["out"] + w["bias"]) - labels) * mask / mask.sum()
        found = {"out": np.einsum("tn,tnh->h", error, both), "bias": error.sum(keepdims=True).reshape(1)}
        for k, way in enumerate(read):
            wanted = error[:, :, None] * w["out"][k * HIDDEN:(k + 1) * HIDDEN]
            driven, recurrent = np.zeros((*x.shape[:2], 4 * HIDDEN)), np.zeros_like(w[f"{way}_state"])
            d_state = d_cell = np.zeros((x.shape[1], HIDDEN))
            for t, enter, forget, leave, value, before, cell_before, cell in reversed(read[way][1]):
                d_state = d_state + wanted[t]
                squashed = np.tanh(cell)
                d_cell = (d_cell + d_state * leave * (1 - squashed ** 2)) * mask[t, :, None]
                driven[t] = np.concatenate([d_cell * value * enter * (1 - enter), d_cell * cell_before * forget * (1 - forget),
                                            d_state * squashed * leave * (1 - leave), d_cell * enter * (1 - value ** 2)], 1)
                recurrent += before.T @ driven[t]
                d_state, d_cell = driven[t] @ w[f"{way}_state"].T, d_cell * forget
            found |= {f"{way}_in": np.einsum("tni,tng->ig", x, driven, optimize=True), f"{way}_state": recurrent,
                      f"{way}_bias": driven.sum((0, 1))}
        return found


#: Made-up wrappers for training layouts: elements around the article, and around everything else.
MAIN_PATHS = [("<article>",), ("<main>",), ("<main>", "<article>"), ("<div>", "content"), ("<div>", "post", "body"),
              ("<div>", "entry", "content"), ("<section>", "article"), ("<div>", "main", "<article>"), ("<div>", "article", "text"),
              ("<div>", "story"), ("<div>", "hentry"), ("<div>", "main", "<section>")]
OTHER_PATHS = [("<nav>",), ("<header>",), ("<footer>",), ("<aside>",), ("<form>",), ("<div>", "ad"), ("<div>", "ads", "banner"),
               ("<div>", "sidebar"), ("<div>", "menu"), ("<div>", "nav"), ("<div>", "cookie", "notice"), ("<div>", "notice"),
               ("<div>", "related"), ("<div>", "share"), ("<div>", "newsletter"), ("<div>", "footer"), ("<div>", "header"),
               ("<div>", "advert"), ("<div>", "promo"), ("<div>", "popup"), ("<ul>", "breadcrumb"), ("<div>", "subscribe"),
               ("<div>", "widget")]
COMMENT_PATHS = [("<section>", "comments"), ("<div>", "comment"), ("<div>", "comments"), ("<ol>", "comment", "list"),
                 ("<ol>", "commentlist"), ("<section>", "disqus", "thread"), ("<div>", "disqus", "thread"), ("<div>", "replies"),
                 ("<div>", "discussion"), ("<div>", "respond")]
_FRAME, _HEAD = ("<html>", "<body>"), ("<html>", "<head>", "<title>")


def _made_page(texts: list[str], rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """A page in a random layout, filled with given texts, and which of its blocks are main text.

    Many wrappers carry class words without a meaning, and in a third of the
    pages the article has no other mark, so that text, links and position count too.
    """
    def pick(options: list) -> tuple[str, ...]:
        return options[rng.integers(len(options))]

    def some(most: int) -> list[str]:
        return [texts[i] for i in rng.integers(0, len(texts), rng.integers(1, most + 1))]

    def marked(path: tuple[str, ...], share: float = 0.4) -> tuple[str, ...]:
        """``path``, often with a random class word."""
        return (*path, "".join(map(chr, rng.integers(97, 123, rng.integers(1, 8))))) if rng.random() < share else path

    unnamed = rng.random() < 0.35
    frame = marked((*_FRAME, "<div>")) if rng.random() < 0.4 else _FRAME
    main = marked(pick([("<div>",), ("<div>", "<div>"), ("<section>",), ("<table>", "<tr>", "<td>")]), 0.8) if unnamed else marked(
        pick(MAIN_PATHS) if rng.random() < 0.6 else MAIN_PATHS[0])

    def other(options: list = OTHER_PATHS) -> list[tuple[Block, int]]:
        plain = unnamed and options is OTHER_PATHS and rng.random() < 0.4
        wrap = marked(pick([("<div>",), ("<div>",), ("<table>", "<tr>", "<td>")]), 0.8) if plain else marked(pick(options))
        inside = not plain and wrap[0] != "<header>" and rng.random() < (0.1 if options is OTHER_PATHS else 0.3)
        inner = pick([("<p>",), ("<ul>", "<li>"), ("<div>",), ("<h3>",), ()])
        linked = float(plain or rng.random() < 0.4 and options is OTHER_PATHS)
        longest = 8 if plain else 60
        return [(Block((*frame, *(main if inside else ()), *wrap, *inner), " ".join(t.split(" ")[:rng.integers(1, longest)]), linked), 0)
                for t in some(6)]

    title = (*pick([(), (), ("<header>",)]), *pick([("<h1>",), ("<h1>",), ("<h2>",)]))
    article = [(Block((*frame, *main, *title), " ".join(texts[0].split(" ")[:rng.integers(2, 12)]), 0.0), 1)] if rng.random() < 0.9 else []
    for text in some(40 if rng.random() < 0.2 else 10):
        inner = [("<p>",), ("<p>", "<b>"), ("<div>",), ("<ul>", "<li>"), ("<h2>",), ("<blockquote>", "<p>"), ()][rng.choice(7, p=[.5, .2, .06, .06, .06, .06, .06])]
        article.append((Block((*frame, *main, *inner), text, float(rng.random() < 0.03)), 1))
    page = [(Block(_HEAD, texts[0], 0.0), 0)] if rng.random() < 0.9 else []
    for _ in range(rng.integers(0, 4)):
        page += other()
    page += article
    if rng.random() < 0.4:
        page += other(COMMENT_PATHS)
    for _ in range(rng.integers(0, 4)):
        page += other()
    blocks, labels = zip(*page)
    return list(blocks), list(labels)


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x, mask = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32), np.zeros((steps, len(pages)))
    for i, page in enumerate(pages):
        x[:len(page), i], mask[:len(page), i] = page, 1
    return x, mask


def fit_labeller(pages: list[str], seed: int = 5) -> Labeller:
    """Train on made layouts filled with the texts of ``pages``; the same pages give the same weights."""
    rng = np.random.default_rng(seed)
    texts = [[b.text for b in page_blocks(page)] for page in pages]
    texts = [t for t in texts if t] or [["text"]]
    model = Labeller.fresh(PATH_BINS + WORD_BINS + 2, rng)
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    spread = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, STEPS + 1):  # Adam
        made = [_made_page(texts[rng.integers(len(texts))], rng) for _ in range(BATCH)]
        x, mask = _padded([np.array([block_vector(b) for b in blocks]) for blocks, _ in made])
        labels = np.zeros(mask.shape)
        for i, (_, own) in enumerate(made):
            labels[:len(own), i] = own
        for name, slope in model.slopes(x, mask, labels).items():
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            spread[name] = 0.99 * spread[name] + 0.01 * slope ** 2
            model.weights[name] -= (0.02 * (1 - step / STEPS) + 1e-3) * (mean[name] / (1 - 0.9 ** step)) / (
                np.sqrt(spread[name] / (1 - 0.99 ** step)) + 1e-8)
    return model


def main_texts(pages: list[str], model: Labeller) -> list[str]:
    """The main text of each page: its blocks labelled as such, joined by one blank."""
    blocks = [page_blocks(page) for page in pages]
    result = [""] * len(pages)
    order = [i for i in np.argsort([len(b) for b in blocks], kind="stable") if blocks[i]]
    while order:  # pages of like length together, so that little of a batch is padding
        size = max(1, _BATCH_BLOCKS // len(blocks[order[-1]]))
        some, order = order[-size:], order[:-size]
        x, mask = _padded([np.array([block_vector(b) for b in blocks[i]]) for i in some])
        chosen = model.scores(x, mask) > 0
        for k, i in enumerate(some):
            result[i] = " ".join(b.text for b, main in zip(blocks[i], chosen[:, k]) if main)
    return result


def extract_text(pages: DataFrame, model: Labeller, html_column: str = "html", keep: list[str] | None = None) -> DataFrame:
    """(row, main_text) for every page, from its whole HTML.

    NULL, empty and textless pages have an empty text. Repeated rows get equal
    texts; other columns are only carried.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(column: pa.Array) -> list[pa.Array]:
        texts: list[str] = []
        for i in range(0, len(column), 256):
            texts += main_texts([page or "" for page in column[i:i + 256].to_pylist()], shared.value)
        return [pa.array(texts, pa.string())]
    return with_text_columns(pages, html_column, lambda: run, "main_text string", keep)


def train_labeller(pages: DataFrame, html_column: str = "html") -> Labeller:
    """A labeller from a bounded sample of pages."""
    texts = (pages.select(F.col(f"`{html_column}`").alias("html")).filter(F.char_length("html").between(1, SAMPLE_MAX_CHARS))
             .withColumn("key", F.xxhash64("html")))
    keys = [row.key for row in texts.select("key").distinct().orderBy("key").limit(SAMPLE_PAGES).collect()]
    sample = texts.filter(F.col("key").isin(keys)).groupBy("key").agg(F.min("html").alias("html")).orderBy("key").collect()
    return fit_labeller([row.html for row in sample])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its main text and the text's length."""
    pages = spark.read.parquet(os.path.join(data_dir, "pages.parquet"))
    return extract_text(pages, train_labeller(pages), keep=["page_id", "url"]).select(
        "row.page_id", "row.url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
