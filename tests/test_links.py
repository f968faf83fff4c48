"""As-of and interval joins against SQL and a plain walk."""

from __future__ import annotations

import random

import pytest

from marquee import jobs
from marquee.operators.matching import latest_before, overlapping_pairs
from marquee.plans import links
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.match_unlinked_payments, links.MATCH_UNLINKED_PAYMENTS_SQL),
                                      (jobs.double_booked_copies, links.DOUBLE_BOOKED_COPIES_SQL)])
def test_jobs_match_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, data_dir(folder)).collect(), duck(data_dir(folder), sql))


def test_latest_event_is_carried_over_task_borders(spark):
    rng = random.Random(3)
    events = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(900), i) for i in range(300)]
    events = [e for e in events if e[1] not in range(300, 600)] + [(None, 5, 999), (1, None, 998)]
    rows = [(rng.choice([1, 1, 4, 2, None]), rng.choice([None, *range(900)]), i) for i in range(400)]
    got = latest_before(spark.createDataFrame(rows, "k long, at long, row long"),
                        spark.createDataFrame(events, "k long, at long, event long"), "k", "at", "event", 16).collect()

    def latest(k, at):
        return max(((t, e) for key, t, e in events if None not in (k, at, t) and key == k and t <= at),
                   default=(None, None))

    assert sorted((r.row, r.event_time, r.event) for r in got) == sorted((i, *latest(k, at)) for k, at, i in rows)


def test_overlaps_with_intervals_of_every_length(spark):
    rng = random.Random(4)
    rows = []
    for i in range(250):
        start = rng.randrange(2000)
        rows.append((rng.choice([1, 1, 2]), i, start, rng.choice([None, start, start - 5, start + rng.choice([1, 9, 700])])))
    got = overlapping_pairs(spark.createDataFrame(rows, "k long, id long, start long, stop long"),
                            "k", "start", "stop", "id", 8).collect()
    real = [(k, i, a, 10 ** 9 if b is None else b) for k, i, a, b in rows if b is None or b > a]
    want = [(k, i, j) for k, i, a, b in real for m, j, c, d in real if k == m and (a, i) < (c, j) and c < b]
    assert sorted((r.k, r.first.id, r.second.id) for r in got) == sorted(want)
