"""Page text and embedding groups. All pages and vectors here are made up for the tests."""

from __future__ import annotations

import time

import numpy as np
import pytest

from trendcast.llm import embedding_groups, page_text

ARTICLE = ("Rivers carry sand &amp; silt", "The delta grew\n by <b>two</b> miles.<br>It still does.", "Nobody <a href=x>measured</a> it before.")
MAIN = "Rivers carry sand & silt The delta grew by two miles. It still does. Nobody measured it before."


def _page(i: int) -> str:
    return (f"<!DOCTYPE html><html><head><title>Rivers {i}</title><script>var a='</p>';</script></head><body>"
            f"<nav><ul><li><a href=/>Home</a></li><li><a href=/a>About</a></li></ul></nav><div class=\"ad\">Buy {i} boats</div>"
            f"<article><h1>{ARTICLE[0]}</h1><p>{ARTICLE[1]}</p><p>{ARTICLE[2]}</article>"
            f"<aside><p>Other rivers</p></aside><section class=\"comments\"><p>Nice text, number {i}!</p></section>"
            f"<form><p>Your name</p></form><footer>&copy; Rivers</footer></body></html>")


def test_main_text_of_pages(spark):
    rows = [(i, _page(i), 1, "x") for i in range(30)] + [(90, None, 1, "x"), (91, "", 1, "x"), (92, "<p", 1, "x"), (92, "<p", 1, "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, row int, text string")
    found = [(r.row.page_id, r.main_text) for r in page_text.extract_text(pages, page_text.train_labeller(pages)).collect()]
    assert len(found) == len(rows)
    assert all(text == MAIN for page, text in found if page < 90)
    assert all(text == "" for page, text in found if page in (90, 91))


TITLE = "How deltas grow"
STORY = ("Rivers carry sand and silt far out to the sea, where it settles.",
         "The delta grew by two miles in a century, and nobody measured it before.",
         "Farmers there grow rice on the new land, which floods each spring.")
BODY = "".join(f"<p>{text}</p>" for text in STORY)
MENU, FOOTER = "<nav><ul><li><a href=/>Home</a></li><li><a href=/a>About</a></li></ul></nav>", "<footer><p>Copyright Rivers Ltd</p></footer>"
COMMENTS = "<p>Great text, thanks for writing it!</p><p>I do not agree with this at all.</p>"
LAYOUTS = {
    "article in a div": f"{MENU}<div class='story'><h1>{TITLE}</h1>{BODY}</div>{FOOTER}",
    "title in a header": f"{MENU}<article><header><h1>{TITLE}</h1></header>{BODY}</article>{FOOTER}",
    "comment thread": f"{MENU}<article><h1>{TITLE}</h1>{BODY}</article><section id='disqus_thread'>{COMMENTS}</section>{FOOTER}",
    "class words without meaning": f"<div class='k1'><a href=/>Home</a> <a href=/b>News</a></div><div class='zq'><h1>{TITLE}</h1>{BODY}</div>{FOOTER}",
    "table": f"<table><tr><td><a href=/>Home</a></td><td><h1>{TITLE}</h1>{BODY}</td></tr></table>{FOOTER}",
    "comments in the article's element": f"{MENU}<main><h1>{TITLE}</h1>{BODY}<ol class='commentlist'><li>{COMMENTS}</li></ol></main>{FOOTER}",
}


def test_other_layouts(spark, sf001):
    labeller = page_text.train_labeller(spark.read.parquet(f"{sf001}/pages.parquet"))
    pages = [f"<html><head><title>{TITLE}</title></head><body>{layout}</body></html>" for layout in LAYOUTS.values()]
    assert dict(zip(LAYOUTS, page_text.main_texts(pages, labeller))) == dict.fromkeys(LAYOUTS, " ".join([TITLE, *STORY]))


def test_pages_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "page_id long, html string")
    assert page_text.extract_text(empty, page_text.train_labeller(empty)).count() == 0


@pytest.mark.parametrize("page", ["<", "<a <b> c", "<script>x", "</p></p>text", "a &#x110000; b", "<!-- open", "<p class='a>b'>t</p>"])
def test_broken_markup_never_raises(page):
    assert all(block.text for block in page_text.page_blocks(page))


@pytest.mark.parametrize("broken", ["<a ", "<div>", "<div>x", '<a ">" ', "<b><p>x</p>", "</p", "<script", "<!", "<!-- "])
def test_long_broken_markup_takes_seconds(broken):
    began = time.process_time()
    blocks = page_text.page_blocks(f"<p>Rivers</p>{broken * (500_000 // len(broken))}")
    assert blocks[0].text == "Rivers"
    assert time.process_time() - began < 20


def test_tags_with_angle_brackets_in_attributes():
    page = "<p title='a < b > c'>Rivers <a href=\"x\" title=\"<b>\">carry</a> sand</p><p class='>open>silt"
    assert [block.text for block in page_text.page_blocks(page)] == ["Rivers carry sand", "<p class='>open>silt"]


@pytest.mark.parametrize("icon", ['<svg class="icon"/>', "<SVG />", "<svg><path d='M0'/>up</svg>"])
@pytest.mark.parametrize("rest", ["", "<svg><text>logo</text></svg>"])
def test_text_after_an_icon_stays(icon, rest):
    page = f"<article><p>{icon}Rivers carry sand</p><p>and silt</p></article>{rest}"
    assert [block.text for block in page_text.page_blocks(page)] == ["Rivers carry sand", "and silt"]


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_groups, "CHUNK", 60)  # several chunks, also for few vectors
    rng = np.random.default_rng(2)
    points = rng.normal(size=(150, 12))
    near = np.concatenate([points[:30] + rng.normal(size=(30, 12)) * s for s in (0.05, 0.2, 0.4)])
    vectors = [v.astype(np.float32).tolist() for v in np.concatenate([points, near, points[:20]])]
    odd = [None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [1.0, None] + [0.0] * 10, [float("inf")] * 12, [1.0] * 3]
    rows = [(i, v, "clash") for i, v in enumerate(vectors + odd)] + [(3, vectors[3], "clash"), (None, vectors[4], "clash")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string")
    good = [i for i in range(len(rows)) if not len(vectors) <= i < len(vectors) + len(odd)]
    unit = np.array([rows[i][1] for i in good], float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    reach = linked
    while ((wider := reach.astype(int) @ reach > 0) != reach).any():
        reach = wider
    want = [(rows[i][0], 0, rows[i][0]) for i in range(len(rows)) if i not in good]
    want += [(rows[i][0], int(linked[k].sum()) - 1, min(rows[good[j]][0] for j in np.flatnonzero(reach[k]) if rows[good[j]][0] is not None))
             for k, i in enumerate(good)]
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted(map(tuple, embedding_groups.embedding_groups(frame).collect()), key=key) == sorted(want, key=key)
    assert embedding_groups.embedding_groups(frame.limit(0)).count() == 0


def test_chunks_meet_once_without_copies(spark):
    trees = spark.createDataFrame([(i // 4, i, bytes([i]), [[0, 1, 2], [0, 1], [0, 2]][i // 4]) for i in range(11)],
                                  "pivot int, chunk int, tree binary, near array<int>")
    pairs = embedding_groups._chunk_pairs(trees, 11)
    found = sorted(tuple(sorted((r.tree[0], r.other_tree[0]))) for r in pairs.collect())
    apart = lambda i, j: {i // 4, j // 4} == {1, 2}
    assert found == [(i, j) for i in range(11) for j in range(i, 11) if not apart(i, j)]
    # Trees are dealt once, by number, not once for each pair that they are in.
    assert "CartesianProduct" in (plan := pairs._jdf.queryExecution().toString()) and "hashpartitioning" not in plan
