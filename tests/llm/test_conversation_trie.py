"""The trie of conversations against a plain one. All chat turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from trendcast.llm.conversation_trie import Parentheses, conversation_trie, gather_messages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "conv_id long, messages array<struct<role: string, text: string>>, depth string, parent_conv_id int"


def plain_trie(conversations):
    """Every node from its list of members."""
    members = {}
    for c, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((c, len(turns) == d))
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved, rows = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        leaves[path] = sum(leaves[p] for p in below) or 1
        own = (len(members[path]) - 1) * len(WORD.findall(path[-1][1])) if path else 0
        saved[path] = own + sum(saved[p] for p in below)
        ends = ",".join(str(c) for c in sorted(c for c, last in members[path] if last))
        rows.add((min(members[path])[0], len(path), min(members[path[:-1]])[0] if path else None, len(members[path]),
                  len(below), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    assert len(rows) == len(members)
    return rows


@pytest.mark.parametrize("shards", [None, 1, 7, 40])
def test_equals_a_plain_trie(spark, shards):
    rng = random.Random(shards)
    turns = [("user", "hi there"), ("user", "hi  there"), ("assistant", "hi there"), (None, "a\nb c"), ("user", None), ("", "")]
    rows = [(i, [rng.choice(turns[:rng.randint(1, 6)]) for _ in range(rng.choice([0, 1, 2, 3, 3, 9]))]) for i in range(400)]
    rows += [(1000 + i, [turns[0], turns[2], ("user", "the same again")]) for i in range(300)]  # one very common conversation
    rows += [(2000, [turns[0]] * 500), (2001, None), (-5, [turns[1]] * 2)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, "clash", 1) for r in [*rows, (None, [turns[0]])]], SCHEMA).repartition(6)
    found = [tuple(r) for r in conversation_trie(df, shards).collect()]
    assert len(set(found)) == len(found) and set(found) == plain_trie(rows)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_messages_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, "system", None), (1, 0, None, "b"), (1, 2, "assistant", "d"), (None, 0, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (found,) = gather_messages(df).collect()
    assert [tuple(m) for m in found.messages] == [("system", ""), ("", "b"), ("assistant", "d"), ("user", "c")]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=200))
def test_closing_parentheses(choices):
    steps, depth = [1], 1
    for c in choices:
        step = -1 if depth > 1 and c % 2 else 1
        steps.append(step)
        depth += step
    steps += [-1] * depth
    stack, want = [], {}
    for i, step in enumerate(steps):
        if step == 1:
            stack.append(i)
        else:
            want[stack.pop()] = i
    opens = np.flatnonzero(np.array(steps) == 1)
    assert Parentheses(np.array(steps)).find_close(opens).tolist() == [want[i] for i in opens]
