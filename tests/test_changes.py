"""Differences between two versions of a table against a plain comparison."""

from __future__ import annotations

import random

from marquee.operators.changes import table_changes

SCHEMA = "id bigint, a string, b string, names array<string>, other array<string>"


def plain_changes(old: list[tuple], new: list[tuple]) -> dict:
    one, other = {r[0]: r for r in old}, {r[0]: r for r in new}
    columns = ["id", "a", "b", "names", "other"]
    found = {}
    for key in one.keys() | other.keys():
        if key not in one or key not in other:
            found[key] = ("removed" if key in one else "added", [])
        elif one[key] != other[key]:
            found[key] = ("changed", [c for c, x, y in zip(columns, one[key], other[key]) if x != y])
    return found


def check(spark, old, new, range_keys):
    got = table_changes(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA), "id", range_keys)
    assert {r.id: (r.change, r.changed_columns) for r in got.collect()} == plain_changes(old, new)


def test_random_versions(spark):
    rng = random.Random(5)
    values, lists = [None, "", "x", "y"], [None, [], [None], ["x"], ["x", None], ["x", "y"]]
    rows = [(i - 50, rng.choice(values), rng.choice(values), rng.choice(lists), rng.choice(lists)) for i in range(300)]
    new = [r if rng.random() < 0.9 else (r[0], rng.choice(values), r[2], r[3], rng.choice(lists))
           for r in rows if rng.random() < 0.95]
    new += [(1000 + i, None, None, None, None) for i in range(3)]
    for range_keys in (1, 7, 10_000):
        check(spark, rows, new, range_keys)
        check(spark, new, rows, range_keys)


def test_values_that_move_to_the_next_column(spark):
    old = [(1, "x", None, ["x"], []), (2, None, "y", [None], []), (3, "x", "y", ["x", "y"], ["z"])]
    new = [(1, None, "x", [], ["x"]), (2, None, "y", [], [None]), (3, "x", "y", ["x"], ["y", "z"])]
    check(spark, old, new, 1)


def test_equal_and_empty_versions(spark):
    rows = [(1, "x", None, [], None)]
    for old, new in ((rows, rows), ([], rows), (rows, []), ([], [])):
        check(spark, old, new, 10)
