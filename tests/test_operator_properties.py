"""Randomized checks of the core operators against brute-force answers."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators import above_mean, number_rows, rank_desc
from marquee.operators.numbering import running_total
from marquee.operators.sessions import sessionize
from tests.compare import assert_same_rows

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

groups = st.integers(min_value=0, max_value=3)
values = st.one_of(st.none(), st.integers(min_value=-5, max_value=5))


@SETTINGS
@given(st.lists(st.tuples(groups, values), min_size=1, max_size=60))
def test_rank_desc(spark, rows):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g int, v int")
    got = {r.id: r.rnk for r in rank_desc(df, ["g"], "v").collect()}
    for i, (g, v) in enumerate(rows):
        peers = [w for h, w in rows if h == g]
        if v is None:
            want = 1 + sum(1 for w in peers if w is not None)
        else:
            want = 1 + sum(1 for w in peers if w is not None and w > v)
        assert got[i] == want


@SETTINGS
@given(st.lists(st.tuples(groups, st.integers(min_value=0, max_value=20)), min_size=1, max_size=80),
       st.integers(min_value=1, max_value=6))
def test_number_rows_within_groups(spark, rows, partitions):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g int, v int")
    got = number_rows(df, ["v"], "n", start=1, partition_by=["g"], partitions=partitions).collect()
    by_group = defaultdict(list)
    for r in got:
        by_group[r.g].append((r.n, r.v))
    assert len(got) == len(rows)
    for g, items in by_group.items():
        items.sort()
        assert [n for n, _ in items] == list(range(1, len(items) + 1))
        assert [v for _, v in items] == sorted(v for _, v in items)


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=15), values), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=5))
def test_running_total(spark, rows, partitions):
    df = spark.createDataFrame(rows, "k int, v int")
    got = running_total(df, "k", "v", "t", partitions=partitions).collect()
    for r in got:
        assert r.t == sum(v for k, v in rows if k <= r.k and v is not None)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.decimals(min_value=-5, max_value=5, places=2,
                                                 allow_nan=False, allow_infinity=False)),
                min_size=1, max_size=40))
def test_above_mean_exact(spark, amounts):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "id int, a decimal(4,2)")
    known = [a for a in amounts if a is not None]
    got = sorted(r.id for r in above_mean(df, "a").collect())
    if not known:
        assert got == []
        return
    mean = sum(known, Decimal(0)) / len(known)
    assert got == [i for i, a in enumerate(amounts) if a is not None and a > mean]


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=2),
                          st.integers(min_value=0, max_value=400)), min_size=1, max_size=80),
       st.integers(min_value=1, max_value=6))
def test_sessionize(spark, events, partitions):
    df = spark.createDataFrame(events, "k int, t long").withColumn("one", F.lit(1))
    got = sessionize(df, "k", "t", "t", "one", 30, partitions=partitions).collect()
    want = []
    per = defaultdict(list)
    for k, t in events:
        per[k].append(t)
    for k, ts in per.items():
        ts.sort()
        s = e = ts[0]
        n = 1
        for t in ts[1:]:
            if t - e >= 30:
                want.append((k, s, e, n))
                s, n = t, 0
            e = t
            n += 1
        want.append((k, s, e, n))
    assert_same_rows(got, want)


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=6), st.integers(min_value=0, max_value=9)),
                min_size=1, max_size=70),
       st.integers(min_value=1, max_value=4), st.integers(min_value=1, max_value=3))
def test_co_occurrence_pairs(spark, rows, block_size, min_groups):
    from itertools import combinations

    from marquee.operators import co_occurrence_pairs
    df = spark.createDataFrame(rows, "g int, item int")
    got = co_occurrence_pairs(df, "g", "item", min_groups, block_size=block_size).collect()
    items = defaultdict(set)
    for g, i in rows:
        items[g].add(i)
    counts = defaultdict(int)
    for held in items.values():
        for a, b in combinations(sorted(held), 2):
            counts[(a, b)] += 1
    assert_same_rows(got, [(a, b, n) for (a, b), n in counts.items() if n >= min_groups])


@SETTINGS
@given(st.lists(st.sampled_from(["a", "b", "c", "d", "e", "f", "g", "h"]), min_size=1, max_size=120),
       st.integers(min_value=1, max_value=4))
def test_heavy_hitter_bounds(spark, items, k):
    from marquee.operators import heavy_hitters
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(3)
    n = len(items)
    share = 0.2
    got = {r.item: r.estimate for r in heavy_hitters(df, "item", share, k).collect()}
    true = defaultdict(int)
    for x in items:
        true[x] += 1
    slack = n / (k + 1)
    for x, c in true.items():
        # Absent items hold at most `slack`; above share + slack an item must be reported.
        if c >= share * n + slack:
            assert x in got
    for x, est in got.items():
        assert true[x] <= est <= true[x] + slack
        assert est >= share * n


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=25), st.integers(min_value=0, max_value=25)),
                min_size=1, max_size=40))
def test_components_match_union_find(spark, edges):
    from marquee.operators import connected_components
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = [(x, min(m), len(m)) for m in members.values() for x in m]
    df = spark.createDataFrame(edges, "a long, b long")
    assert_same_rows(connected_components(df, "a", "b").collect(), want)
