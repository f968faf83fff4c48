"""MinHash groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from marquee.llm import minhash
from marquee.operators import connected_components

SCHEMA = "doc_id long, text string, component_id string, kept int"


def plain_groups(texts: dict, shingle: int, percent: int):
    sets = {i: set(minhash.shingle_set(t or "", shingle).tolist()) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if common and common * 100 >= len(sets[a] | sets[b]) * percent and group[b] < group[a]:
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def near_copies(rng, copies, words):
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(words)]
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randrange(6)):
            text[rng.randrange(words)] = rng.choice(["Edited", f"x{rng.randrange(10 ** 6)}"])
        yield " ".join(text)


@pytest.mark.parametrize("copies", [6, 90])
def test_groups_match_all_pairs(spark, copies):
    rng = random.Random(copies)
    texts = [None, "", " \n\t", "One two", "one  TWO", "a b c d e", "a b c d e f", "É b c d e", "é b c d e"]
    for words in (60, 150):
        texts += near_copies(rng, copies, words)
    texts += ["long text " * 9000, "long text " * 9001]
    documents = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in minhash.near_duplicates(documents, percent=85).collect()}
    assert got == plain_groups(dict(enumerate(texts)), 5, 85)


def test_two_agreeing_collections_share_a_bucket(spark):
    halves = [[n for n in range(9)], [n if n in (3, 7) else -1 - n for n in range(9)]]
    entries = spark.createDataFrame([(i, 10, h) for i, h in enumerate(halves)], "entry long, size int, halves array<long>")
    buckets = minhash._buckets(entries).groupBy("bucket").count()
    assert buckets.where("count = 2").count() == 1 and buckets.where("count = 1").count() == 70


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(4, "the same few words of text", "x", 0)] * 2 + [(None, "the same few words of text", "x", 0),
                                                           (None, None, "x", 0), (2, "other words altogether", "x", 0)]
    documents = spark.createDataFrame(rows, SCHEMA)
    got = [(r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicates(documents).collect()]
    assert sorted(got, key=str) == sorted([(4, 4, True), (4, 4, True), (None, 4, False), (None, None, True),
                                           (2, 2, True)], key=str)
    assert minhash.near_duplicates(documents.limit(0)).collect() == []


def test_versions_of_many_variants_of_one_text(spark):
    """Made-up texts: 12 variants of one text in 25 versions each, so all crowd the same buckets."""
    rng, texts = random.Random(1), []
    for variant in range(12):
        common = [f"w{i}" for i in range(200)]
        for place in rng.sample(range(200), 2):
            common[place] = f"v{variant}"
        for _ in range(25):
            text = list(common)
            text[rng.randrange(200)] = f"x{rng.randrange(10 ** 6)}"
            texts.append(" ".join(text))
    documents = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in minhash.near_duplicates(documents, percent=85).collect()}
    assert got == plain_groups(dict(enumerate(texts)), 5, 85)


def test_shared_difference_links_members_far_from_the_usual(spark):
    """Made-up sets: 30 members lack the same runs of a common set, so that only what they lack links them."""
    whole, less = set(range(100)), set(range(70))
    sets = [whole | {1000 + i} for i in range(40)] + [less | {2000 + i} for i in range(30)]
    members = spark.createDataFrame([(1, i, len(s), sorted(s)) for i, s in enumerate(sets)],
                                    "bucket long, entry long, size int, runs array<long>")
    groups = connected_components(minhash.crowd_links(members, 85), "a", "b").collect()
    assert {r.node: r.component for r in groups} == {i: 0 if i < 40 else 40 for i in range(70)}


def test_group_gives_fewer_links_than_members(spark):
    """Made-up sets: 15 members far from the usual set are all linked with each other."""
    whole, less = set(range(100)), set(range(70))
    sets = [whole | {1000 + i} for i in range(40)] + [less | {2000 + i} for i in range(15)]
    members = spark.createDataFrame([(1, i, len(s), sorted(s)) for i, s in enumerate(sets)],
                                    "bucket long, entry long, size int, runs array<long>")
    links = minhash.crowd_links(members, 85)
    assert links.count() < len(sets)
    groups = connected_components(links, "a", "b").collect()
    assert {r.node: r.component for r in groups} == {i: 0 if i < 40 else 40 for i in range(55)}


def test_groups_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(minhash, "CROWDED", 20)
    texts = dict(enumerate([*near_copies(random.Random(3), 70, 60), *near_copies(random.Random(4), 8, 60)]))
    documents = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in minhash.near_duplicates(documents, percent=85).collect()}
    assert got == plain_groups(texts, 5, 85)


def test_rows_not_wanted_are_dropped_before_they_move(spark):
    rows = spark.range(5000).selectExpr("id", "id * 7 AS hash")
    kept = minhash._marked(rows, rows.where("id % 50 = 0").select("hash"), "hash")
    ids = {r.id for r in kept.collect()}
    assert kept.columns == rows.columns and set(range(0, 5000, 50)) <= ids and len(ids) < 110
