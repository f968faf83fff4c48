"""The source audit against plain Python over every pair and term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from marquee.llm import source_audit

SCHEMA = "doc_id long, text string, lang string, source string, term string, value int"


def plain_audit(rows, min_docs, top_terms):
    used, n_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        used[lang or "", source or ""].update(terms)
        n_docs[lang or ""].update(set(terms))
    out = []
    for lang in {lang for lang, _ in used}:
        kept = [t for t, n in n_docs[lang].items() if n >= min_docs]
        groups = {s: used[lang, s] for l, s in used if l == lang}
        share = lambda counts: {t: 1 + 10 ** 9 * (counts[t] + 1) // (sum(counts[k] for k in kept) + len(kept))
                                for t in kept}
        shares, whole = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        gap = lambda p, q: (p - q) ** 2 // q
        for s in groups:
            pairs = [(o, sum(gap(shares[s][t], shares[o][t]) for t in kept)) for o in groups if o != s]
            over = [(t, gap(shares[s][t], whole[t])) for t in kept if groups[s][t] and shares[s][t] > whole[t]]
            for part, found, limit in (("pair", pairs, None), ("term", over, top_terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(found[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize("held", [3, 500_000])
def test_matches_every_pair_and_term(spark, monkeypatch, held):
    monkeypatch.setattr(source_audit, "HELD_TERMS", held)
    rng = random.Random(held)
    words = ["Apple", "apple", "été", "Été", "pear", "x1y", "fig", "ʼ", "plum", "KIWI"]
    texts = [None, "", "123 !?"] + [" ".join(rng.choices(words, k=rng.choice([2, 9, 60]))) for _ in range(25)]
    rows = [(i, rng.choice(texts), rng.choice(["en", "fr", None]), rng.choice(["a", "b", "", None, "c"]), "x", 1)
            for i in range(200)]
    rows += [(i, "apple pear fig " * 9, "en", "a", "x", 1) for i in range(150)] + [(9, None, "de", "a", "x", 1),
                                                                                  (9, "rare", "de", "b", "x", 1)]
    got = source_audit.audit_sources(spark.createDataFrame(rows, SCHEMA), top_terms=4).collect()
    assert sorted(map(tuple, got)) == plain_audit(rows, 3, 4)


def test_empty_table(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
