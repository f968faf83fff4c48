"""Co-rental pairs, components, PageRank and frequent category sets vs brute force."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from marquee import jobs
from marquee.operators.graph import connected_components, pagerank
from marquee.sources import StoreTables
from tests.compare import assert_same_rows
from tests.conftest import duck


def test_components_of_a_path(spark):
    # A long chain needs many rounds of plain propagation; pointer jumping shortens it.
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r.node: (r.component, r.size) for r in connected_components(edges, "a", "b").collect()}
    assert got[40] == (0, 41) and got[101] == (100, 2)


def test_pagerank_small(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0)], "a long, b long, w double")
    got = {r.node: r.score for r in pagerank(edges, "a", "b", "w").collect()}
    # Star around 2: closed form for two leaves and one centre.
    centre = (0.15 / 3 + 0.85 * 2 * (0.15 / 3)) / (1 - 0.85 ** 2)
    assert abs(got[2] - centre) < 1e-9 and abs(got[1] - got[3]) < 1e-12


def test_pagerank_computes_its_edges_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    edges = (spark.createDataFrame([(i, i + 1, 1.0) for i in range(20)], "a long, b long, w double")
             .mapInArrow(count, "a long, b long, w double"))
    assert pagerank(edges, "a", "b", "w").count() == 21
    assert computed.value == 20


def test_frequent_category_sets_match_apriori(spark, sf001):
    baskets = defaultdict(set)
    for cust, name in duck(sf001, """
        SELECT DISTINCT r.customer_id, c.name FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
        JOIN film_category fc ON fc.film_id = i.film_id JOIN category c ON c.category_id = fc.category_id
        WHERE r.customer_id <> 1"""):
        baskets[cust].add(name)
    total = len(baskets)
    want, level = [], [frozenset([x]) for x in sorted({x for b in baskets.values() for x in b})]
    while level:
        counts = {s: sum(1 for b in baskets.values() if s <= b) for s in level}
        kept = [s for s, c in counts.items() if c >= 0.2 * total]
        want += [(sorted(s), len(s), counts[s], counts[s] / total) for s in kept]
        level = list({a | b for a, b in combinations(kept, 2) if len(a | b) == len(a) + 1})
    got = [(list(r.items), r.size, r.customers, r.support)
           for r in jobs.frequent_category_sets(spark, sf001).collect()]
    assert_same_rows(got, want)


def test_film_separation_matches_plain_search(spark, sf001):
    pairs = {(r.film_a, r.film_b) for r in jobs.co_rented_film_pairs(spark, sf001).collect()}
    near = {}
    for a, b in pairs:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    films = {r.film_id for r in StoreTables(spark, sf001).film.select("film_id").collect()}
    steps, frontier = {}, {max(films & near.keys())}
    while frontier:
        steps.update(dict.fromkeys(frontier, max(steps.values(), default=-1) + 1))
        frontier = {n for film in frontier for n in near[film]} - steps.keys()
    assert {r.film_id: r.steps for r in jobs.film_separation(spark, sf001).collect()} == steps


def test_steps_along_a_chain(spark):
    from marquee.operators.graph import steps_from

    edges = spark.createDataFrame([(i, i + 1) for i in range(5)] + [(8, 9), (0, 2)], "a long, b long")
    found = lambda start: {r.node: r.steps for r in
                           steps_from(edges, "a", "b", spark.createDataFrame([(start,)], "x long")).collect()}
    assert found(5) == {5: 0, 4: 1, 3: 2, 2: 3, 1: 4, 0: 4}
    assert found(77) == {}
