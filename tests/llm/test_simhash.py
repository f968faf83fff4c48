"""Fingerprints and groups against a direct computation over all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from marquee.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], max_bits: int = 3) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_any_five_equal_bytes_share_a_list():
    from itertools import combinations

    assert all(any(set(group) <= set(five) for group in simhash.POSITION_GROUPS)
               for five in combinations(range(8), 5))


def test_fingerprints_and_groups_match_all_pairs(spark):
    rng = random.Random(7)
    vocabulary = ["Alpha", "bêta", "gamma.", "Delta", "É", "x", "ζ", "omega", "ΣΑΣ", "kilo"]
    texts = [None, "", " \t\n", "One", "one", "Two words", "a b c", "A B C", "a b c d"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=rng.choice([4, 40, 700]))
        texts += [" ".join(words), " ".join(words), " ".join([*words, "extra"])]
    rows = list(enumerate(texts))
    documents = spark.createDataFrame([(i, t, "z", 1) for i, t in rows],
                                      "doc_id long, text string, fingerprint string, component_id int")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_groups(prints)
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


@pytest.mark.parametrize("crowded", [0, 5, 1000])
@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, crowded, max_bits):
    rng = random.Random(max_bits)
    prints = {0: 0, 1: (1 << 64) - 1}
    for seed in (rng.getrandbits(64) for _ in range(6)):
        for _ in range(8):
            prints[len(prints)] = seed
            for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3])):
                seed ^= 1 << bit
    distinct = {f: i for i, f in sorted(prints.items(), reverse=True)}
    prints = {i: f for f, i in distinct.items()}
    entries = spark.createDataFrame([(i, f - (1 << 64) if f >> 63 else f) for i, f in prints.items()],
                                    "id long, simhash long")
    pairs = {(r.a, r.b) for r in simhash.links(entries, max_bits, crowded).collect()}
    assert all((prints[a] ^ prints[b]).bit_count() <= max_bits for a, b in pairs)
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    assert group == plain_groups(prints, max_bits)


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    twice = spark.createDataFrame([(3, "same text here"), (3, "same text here"), (5, "same text here")], schema)
    assert sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(twice).collect()) == \
        [(3, 3), (3, 3), (5, 3)]
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).collect() == []


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "river stone", "a"), (3, "river stone", "a"), (3, "another text", "b"), (2, "another text", "c"),
            (None, "another text", "d"), (None, "no id here", "e"), (None, "no id here", "f"), (9, None, "g"),
            (8, "", "h")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component string")
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == \
        [(0, "no id here"), (2, "another text"), (3, "river stone"), (8, "")]
    assert simhash.drop_near_duplicates(documents.limit(0)).collect() == []
