"""The conversation trie against one built in plain Python. All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from marquee.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, hi string"


def plain_trie(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(t[2:] for t in sorted(found)) for conv, found in turns.items()}
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[paths[conv][:depth]].append(conv)
    children = Counter(opening[:-1] for opening in members if opening)
    leaves, saved = Counter(), Counter()
    for opening, convs in members.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += not children[opening]
            saved[opening[:depth]] += (len(convs) - 1) * len(opening[-1][1].split()) if opening else 0
    return {(convs[0], len(opening), members[opening[:-1]][0] if opening else None, len(convs), children[opening],
             leaves[opening], saved[opening],
             hashlib.sha256(",".join(str(c) for c in convs if paths[c] == opening).encode()).hexdigest())
            for opening, convs in members.items()}


def built(openings):
    rows = trie.prefix_trie(openings).join(trie.ending_digests(openings), trie.NODE, "left").collect()
    return [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens,
             r.ends_sha256 or hashlib.sha256().hexdigest()) for r in rows]


@pytest.mark.parametrize("block", [4, 64])
def test_matches_plain_trie(spark, monkeypatch, block):
    monkeypatch.setattr(trie, "BLOCK", block)
    rng = random.Random(block)
    rows = []
    for conv in range(40):
        length = 37 if conv == 5 else rng.randrange(1, 7)
        rows += [(conv, turn, rng.choice(["user", None]), rng.choice(["hi", "go on", "", None]), 1, "x")
                 for turn in range(length)]
    rows += [(41, 0, "user", "hi", 1, "x")] * 3 + [(42, None, "user", "first", 1, "x"), (42, 0, "user", "hi", 1, "x")]
    rows += [(None, 0, "user", "belongs to none", 1, "x")]
    got = built(trie.name_openings(trie.read_turns(spark.createDataFrame(rows, SCHEMA))))
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(rows)


def test_conversations_without_turns_and_empty_table(spark):
    turns = trie.read_turns(spark.createDataFrame([(7, 0, "user", "hello there", 1, "x")], SCHEMA))
    silent = spark.createDataFrame([(3,), (7,)], "conv_id long")
    ends = {conv: hashlib.sha256(str(conv).encode()).hexdigest() for conv in (3, 7)}
    assert sorted(built(trie.name_openings(turns, silent))) == \
        [(3, 0, None, 2, 1, 1, 0, ends[3]), (7, 1, 3, 1, 0, 1, 0, ends[7])]
    assert built(trie.name_openings(turns.limit(0))) == []
