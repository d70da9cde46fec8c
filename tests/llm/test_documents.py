"""Document operators against brute-force versions. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendcast.llm import byte_bpe, line_dedup, near_duplicates, pieces, quality, repeated_passages, source_mix, token_files, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, size string, node string"


def _row(doc_id, text, source="a"):
    return doc_id, text, "xx", source, None, 1, "clash", None


@pytest.fixture(scope="module")
def texts():
    """Near and exact copies, shared passages, NULL, empty, blank, short, long and repeated texts."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [[rng.choice(vocabulary) for _ in range(rng.choice([3, 6, 12, 40, 90, 200, 420]))] for _ in range(40)]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    found = [None, "", " \t\n", "one", "one", "É ü\n#$%", "x " * 3000, "<|endoftext|> it's odd"]
    for words in base:
        found.append(" ".join(words))
        for edits in (0, 1, 3, 12):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary).upper()
            found.append("\n".join([" ".join(copy[:30]), " ".join(copy[30:])]))
        found.append(" ".join(words[:20] + passage + words[20:]))
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [_row(i, t, "abc"[i % 3] if i % 7 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], _row(None, texts[12])], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _sets(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicate_groups(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    sets, group = [_sets(r.text) for r in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = Counter((r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group))
    found = near_duplicates.near_duplicate_groups(docs)
    assert Counter(tuple(r) for r in found.select("id", "n_shingles", "component_id").collect()) == want
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.filter(F.trim(F.regexp_replace("text", r"\s", "")) != "").count() == len({g for g, s in zip(group, sets) if s})
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 600), st.integers(0, 10**6))
def test_similar_sets_share_signatures(size, seed):
    rng = np.random.default_rng(seed)
    common = rng.integers(0, 2**63, size, dtype=np.uint64)
    extra = rng.integers(0, 2**63, size // 4, dtype=np.uint64)
    cut = rng.integers(0, len(extra) + 1)
    sets = [np.unique(np.concatenate([common, part])) for part in (extra[:cut], extra[cut:])]
    owner, sizes = np.repeat([0, 1], [len(s) for s in sets]), np.array([len(s) for s in sets])
    kept = [set(), set()]
    for who, signed, _ in near_duplicates.signatures(owner, np.concatenate(sets), sizes, 80):
        for i in (0, 1):
            kept[i] |= set(signed[who == i].tolist())
    if 100 * size >= 80 * (size + len(extra)):
        assert kept[0] & kept[1]


def test_repeated_passages(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    split = [WORD.findall(r.text or "") for r in rows]
    starts = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    want = Counter()
    for row, words in zip(rows, split):
        gone = {k for i in range(len(words) - 34) if starts[tuple(words[i:i + 35])] > 1 for k in range(i, i + 35)}
        want[row.doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    found = repeated_passages.cut_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed", "kept")
    assert Counter(tuple(r) for r in found.collect()) == want
    assert repeated_passages.cut_repeated_passages(empty).count() == 0


def test_encoding_matches_the_tokenizer_library(docs, empty):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    for row in coded.select("row.text", "ids", "decoded").collect():
        assert row.ids == library.encode_ordinary(row.text or "") and bytes(row.decoded).decode() == (row.text or "")
    assert byte_bpe.encode_documents(empty, ranks).count() == 0


def test_new_pieces_are_encoded_together_and_only_once():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    chosen, calls, bulk = random.Random(3), [], byte_bpe.BulkEncoder(ranks)
    # Made-up texts: words, marks and all kinds of white space in any order.
    parts = [" ", "  ", "\n", "\t", "\xa0", "\x1c", "\x85", "\u2003", "\u3000", "\u201ca", "\u0301", "日本", "'s", "'re", "19", "the", "ering", "...", "Qz", "x" * 70]
    texts = ["".join(chosen.choices(parts, k=chosen.randrange(25))) for _ in range(3000)] + ["", None]
    split = pieces.split_each(regex.compile(byte_bpe.SPLIT).findall)
    known = pieces.KnownPieces(lambda new: calls.append(new) or bulk.encode(new))
    for _ in range(2):
        found = [ids for run in pieces.text_ids(pa.array(texts), split, known) for ids in run.to_pylist()]
        assert found == [library.encode_ordinary(text or "") for text in texts]
    short = [piece for new in calls for piece in new if len(piece) <= 64]
    assert len(calls) == 2 and len(short) == len(set(short)) > 500


@settings(max_examples=60, deadline=None)
@given(st.text("abtheions ", max_size=80), st.text("thes ing", max_size=10), st.integers(0, 80), st.integers(0, 10))
def test_appends_and_edits_agree_with_encoding_anew(text, new, start, length):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    encoder = byte_bpe.PrefixEncoder({t: r for t, r in ranks.items() if len(t) < 6})
    data, piece = text.encode(), new.encode()
    start = min(start, len(data))
    last = encoder.extend(data, [])
    changed, updated = encoder.edit(data, last, start, min(start + length, len(data)), piece)
    assert updated == encoder.extend(changed, [])
    assert encoder.extend(data + piece, list(last)) == encoder.extend(data + piece, [])
    assert encoder.tokens(last) == [encoder.ranks[t] for t in encoder.merged(data)]


def test_token_files_round_trip(spark, docs, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    path = os.path.join(tempfile.mkdtemp(prefix="tokens-"), "files")
    table = token_files.write_token_files(docs, path, definition)
    found = sorted(token_files.read_token_files(spark, path, table).collect(), key=lambda r: r.start)
    order = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    before = 0
    for row, doc in zip(found, order, strict=True):
        ids = Tokenizer.from_str(definition).encode(doc.text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc.doc_id, before, len(ids), np.array(ids, "<u4").tobytes())
        before += len(ids)
    nothing = token_files.write_token_files(empty, f"{path}-empty", definition)
    assert token_files.read_token_files(spark, f"{path}-empty", nothing).count() == 0


def test_words_that_differ_in_case_and_marks_share_their_pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    encoder, library, chosen = token_files._Encoder(definition), Tokenizer.from_str(definition), random.Random(5)
    # Made-up texts: every Latin-1 character, joining marks, other scripts and added tokens in any order.
    parts = [*map(chr, range(256)), *"   ", "\u030c", "J\u030c", "\u03a3", "\u0130", "日本", "'S", "'re", "The", "ering", "<|endoftext|>", "\u2003"]
    texts = ["".join(chosen.choices(parts, k=chosen.randrange(40))) for _ in range(4000)] + ["", None]
    want = [np.array(x.ids + [1], "<u4").tobytes() for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert list(encoder.tokens(pa.array(texts))) == want
    met = len(encoder.known.recent)
    list(encoder.tokens(pa.array(["Qzvx qzvx, QZVX! (qzvx)"])))
    assert len(encoder.known.recent.keys() & {"qzvx"}) == 1 and len(encoder.known.recent) <= met + 5


@pytest.mark.parametrize("change", [{}, {"normalizer": None}])
def test_each_different_piece_is_looked_up_once(change):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        definition = json.dumps(json.load(file) | change)
    encoder, library, asked = token_files._Encoder(definition), Tokenizer.from_str(definition), []
    look_up = encoder.known.ids
    encoder.known.ids = lambda found: asked.extend(found) or look_up(found)
    # Made-up texts whose words differ in marks only.
    texts = ["the, (the) the! it's the's 'the' 'll", None, "the' 's the''s don't 've'vex 日本 the日本"]
    want = [np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes() for text in texts]
    assert list(encoder.tokens(pa.array(texts))) == want
    assert len(asked) == len(set(asked)) > 10


@pytest.mark.parametrize("size", [0, 1, 1023, 1025, 200_000])
def test_blocks_decode_from_any_checkpoint(size):
    ids = np.random.default_rng(size).zipf(1.3, size) % 500
    table = token_files.Frequencies.scaled(np.bincount(ids, minlength=500) + (size == 0))
    coded, symbols = token_files.encode_block(ids, table), token_files.symbol_table(table)
    assert (token_files.decode_block(*coded, size, table, symbols) == ids).all()
    for first in range(0, size, 61_000):
        assert (token_files.decode_block(*coded, size, table, symbols, first, first + 70) == ids[first:first + 70]).all()


def test_source_mix(docs, empty):
    rows = [r.asDict(recursive=True) for r in source_mix.mix_sources(docs).collect()]
    targets, sizes, taken = {}, Counter(), Counter()
    for r in rows:
        source, size = r["row"]["source"], len(WORD.findall(r["row"]["text"] or ""))
        assert r["size"] == size and r["copies"] <= (2 if size else 0)
        targets[source] = r["target"]
        sizes[source] += size
        taken[source] += r["copies"] * size
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 for s in targets)
    order = sorted(targets, key=lambda s: (s is None, s))
    free = {s: targets[s] / (5, 2, 1)[i % 3] for i, s in enumerate(order) if targets[s] < 2 * sizes[s] - 1e-6}
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert all(abs(taken[s] - targets[s]) <= 3000 for s in targets)
    assert source_mix.mix_sources(empty).count() == 0


def test_line_dedup(spark, empty):
    body = [" ".join(f"d{i}w{k}" for k in range(30)) for i in range(12)]
    rows = [_row(i, f"Home | About us \n{body[i]}\n\nlocal {i // 6}", f"site{i % 6}") for i in range(12)]
    rows += [_row(100 + i, "a copy of one text\nin many places", f"site{i}") for i in range(6)] + [_row(200, None), _row(201, "")]
    found = {r.row.doc_id: r for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i].text == f"{body[i]}\n" and found[i].n_removed == 2 for i in range(12))
    assert all(found[100 + i].text == "a copy of one text\nin many places" for i in range(6))
    assert found[200].text is None and found[201].text == "" and len(found) == len(rows)
    assert line_dedup.drop_boilerplate(empty).count() == 0


def test_boilerplate_goes_from_short_pages_but_not_from_copies(spark):
    header, article = "Home | About us | Contact | All rights reserved", [f"part {k} of an article that many sites print" for k in range(4)]
    pages = [_row(i, f"{header}\nnote {i}", f"site{i}") for i in range(12)] + [_row(50, header, "site1")]
    copies = [_row(100 + i, "\n".join(article) + "\n" * (i % 2), f"site{i}") for i in range(6)]
    changed = [_row(200, "\n".join([header, *article[:3], "an ending of its own"]), "site9")]
    rows = line_dedup.drop_boilerplate(spark.createDataFrame(pages + copies + changed, SCHEMA)).collect()
    found = {r.row.doc_id: (r.text, r.n_removed) for r in rows}
    assert all(found[i] == (f"note {i}", 1) for i in range(12)) and found[50] == ("", 1)
    assert all(found[row[0]] == (row[1], 0) for row in copies)
    assert found[200] == ("\n".join([*article[:3], "an ending of its own"]), 1)


def test_pages_that_are_only_a_header_do_not_protect_it(spark):
    header = "Home | About us | Contact"
    pages = [_row(i, header, f"site{i}") for i in range(8)]
    pages += [_row(100 + i, f"{header}\nown text {i} of this page", f"site{i}") for i in range(7)]
    rows = line_dedup.drop_boilerplate(spark.createDataFrame(pages, SCHEMA)).collect()
    assert {r.row.doc_id: r.text for r in rows} == {i: "" for i in range(8)} | {100 + i: f"own text {i} of this page" for i in range(7)}


def plain_line_dedup(pages, least=5):
    """The rule for boilerplate, page by page."""
    split = [[line.strip(" \t\n\v\f\r") for line in text.split("\n")] for text, _ in pages]
    bodies = [tuple(line for line in lines if line) for lines in split]
    sites, texts, homes = {}, {}, {}
    for body, (_, site) in zip(bodies, pages):
        homes.setdefault(body, set()).add(site)
        for line in body:
            sites.setdefault(line, set()).add(site)
            texts.setdefault(line, set()).add(body)
    whole = {b for b, found in homes.items() if b and len(found) >= least
             and (sum(map(len, b)) >= line_dedup.LONG or any(len(texts[line]) < least for line in b))}
    places = {}
    for body in bodies:
        for line in body:
            places.setdefault(line, []).append(body in whole)
    gone = {line for line, found in sites.items() if len(found) >= least and np.mean(places[line]) < line_dedup.COPIED}
    return ["\n".join(raw for raw, line in zip(text.split("\n"), lines) if body in whole or line not in gone)
            for (text, _), lines, body in zip(pages, split, bodies)]


def test_line_dedup_equals_its_rule(spark):
    rng = random.Random(21)
    common = [f"menu entry {i}" for i in range(5)] + [f"long paragraph {i} " * 12 for i in range(5)]
    pages = []
    for _ in range(60):
        lines = rng.sample(common, rng.randint(0, 4)) + [f"own {rng.random()}" for _ in range(rng.randint(0, 2))]
        pages += [(" \n".join(lines), f"site{rng.randrange(12)}") for _ in range(rng.choice([1, 1, 2, 9]))]
    rows = line_dedup.drop_boilerplate(spark.createDataFrame([_row(i, *page) for i, page in enumerate(pages)], SCHEMA)).collect()
    assert [r.text for r in sorted(rows, key=lambda r: r.row.doc_id)] == plain_line_dedup(pages)


def test_a_quality_score_depends_on_its_text_alone():
    rng = np.random.default_rng(5)
    weights = rng.normal(size=2 * quality.BINS).astype(np.float32)
    texts = ["abc de", "x", "", "some words 1", "é", "abc de"]

    def scores(found):
        return np.concatenate([quality._margins(part, weights) for part in quality.words(quality.pa.array(found))]).tolist()

    together = scores(texts)
    assert together == [scores([t])[0] for t in texts] and together[::-1] == scores(texts[::-1])


def _labelled(spark, column, odd_word):
    """Texts of random words, every fourth with words of one class; labels mark exactly those."""
    rng = random.Random(9)
    texts = [" ".join([*(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(60)),
                       *([odd_word] * 3 if i % 4 == 0 else [])]) for i in range(1200)]
    docs = spark.createDataFrame([_row(i, t) for i, t in enumerate(texts)], SCHEMA)
    return docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1200)], f"doc_id long, {column} int")


def test_toxicity_on_held_out_documents(spark, empty):
    docs, labels = _labelled(spark, "toxic", "nastyword")
    model = toxicity.train_toxicity(docs, labels)
    held = [r for r in toxicity.score_toxicity(docs, model).collect() if zlib.crc32(str(r.row.doc_id).encode()) % 5 == 0]
    assert np.mean([(r.score >= 0.5) == (r.row.doc_id % 4 == 0) for r in held]) > 0.97
    odd = toxicity.score_toxicity(spark.createDataFrame([_row(1, None), _row(2, ""), _row(3, "?")], SCHEMA), model).collect()
    assert len({r.score for r in odd}) == 1 and odd[0].score < 0.5
    assert toxicity.score_toxicity(empty, toxicity.train_toxicity(empty, labels)).count() == 0
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns


def test_quality_measures_and_verdicts(spark, docs, empty):
    training, labels = _labelled(spark, "quality", "fine#word")
    model = quality.train_quality(training, labels)
    verdicts = [r for r in quality.judge_quality(training, model).collect() if zlib.crc32(str(r.row.doc_id).encode()) % 5 == 0]
    assert np.mean([r.kept == (r.row.doc_id % 4 == 0) for r in verdicts]) > 0.97
    for r in quality.judge_quality(docs, model).collect():
        text = r.row.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {k for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        want = len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)
    assert quality.judge_quality(empty, quality.train_quality(empty, labels)).count() == 0


def test_digests_of_encodings(docs):
    found = byte_bpe.encoding_digests(docs, os.environ["TOKENIZER_DIR"]).collect()
    texts = Counter((r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in docs.collect())
    assert Counter((r.doc_id, r.decoded_sha256) for r in found) == texts
