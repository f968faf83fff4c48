"""Sessions: operator vs a brute-force walk, batch and streaming reports vs DuckDB."""

from __future__ import annotations

import random
from itertools import groupby

import pytest

from marquee import jobs
from marquee.operators.sessions import sessionize
from marquee.plans.rentals import RENTAL_SESSIONS_SQL
from marquee.streaming import jobs as streams
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck
from tests.test_streaming import staged_run


def brute_sessions(rows, gap):
    out = []
    for k, g in groupby(sorted(rows), key=lambda r: r[0]):
        ts = [t for _, t in g]
        s = e = ts[0]
        n = 1
        for t in ts[1:]:
            if t - e >= gap:
                out.append((k, s, e, n))
                s, n = t, 0
            e = t
            n += 1
        out.append((k, s, e, n))
    return out


def test_sessionize_hot_key_over_many_tasks(spark):
    rnd = random.Random(7)
    rows = []
    for k in range(6):
        t = 0
        for _ in range(4000 if k == 0 else 60):
            t += rnd.choice([0, 1, 5, 29, 30, 31, 200])
            rows.append((k, t))
    df = spark.createDataFrame(rows, "k long, t long").selectExpr("k", "t", "1 AS one")
    got = sessionize(df, "k", "t", "t", "one", 30, partitions=9).collect()
    assert_same_rows(got, brute_sessions(rows, 30))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rental_sessions(spark, folder):
    root = data_dir(folder)
    assert_same_rows(jobs.rental_sessions(spark, root).collect(), duck(root, RENTAL_SESSIONS_SQL))


def test_stream_rental_sessions_restart(spark, tmp_path):
    root = data_dir("sf0.01")
    out = str(tmp_path / "job")
    got = staged_run(tmp_path, root, "rental", lambda src: streams.rental_sessions(
        spark, src, out, max_files_per_trigger=1))
    assert_same_rows(got.collect(), duck(root, RENTAL_SESSIONS_SQL))


def test_long_interval_covers_sessions_of_later_tasks(spark):
    """A session that spans many tasks takes in everything below its end."""
    from marquee.operators import sessionize

    rows = [(1, 0, 900, 5)] + [(1, s, s, 1) for s in range(10, 1000, 50)] + [(2, 5, 5, 1)]
    df = spark.createDataFrame(rows, "k long, s long, e long, n long")
    for parts in (1, 3, 8):
        got = sessionize(df, "k", "s", "e", "n", 20, partitions=parts).collect()
        assert sorted(tuple(r) for r in got) == [(1, 0, 910, 24), (1, 960, 960, 1), (2, 5, 5, 1)]
