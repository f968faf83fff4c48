"""Run history and stock reports against SQL and a plain walk through time."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest

from marquee import jobs
from marquee.plans import audit, stock
from tests import plain
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck


def _duck(root, sql, *tables):
    import duckdb

    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, sql, tables", [
    ("audit_run_totals", audit.AUDIT_RUN_TOTALS_SQL, ["report_audit"]),
    ("report_failure_streaks", audit.REPORT_FAILURE_STREAKS_SQL, ["report_audit"]),
    ("film_payback_dates", stock.FILM_PAYBACK_DATES_SQL, ["film", "inventory", "rental", "payment"]),
    ("revenue_restatement", stock.REVENUE_RESTATEMENT_SQL, ["payment"]),
])
def test_matches_duckdb(spark, name, sql, tables, folder):
    root = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, root).collect(), _duck(root, sql, *tables))


def test_peak_copies_out_matches_a_walk(spark, sf001):
    places = {i["inventory_id"]: (i["store_id"], i["film_id"]) for i in plain.rows(sf001, "inventory")}
    copies, spans = defaultdict(int), defaultdict(list)
    for place in places.values():
        copies[place] += 1
    for r in plain.rows(sf001, "rental"):
        stop = r["return_date"] or datetime.datetime.max
        if r["inventory_id"] in places and stop > r["rental_date"]:
            spans[places[r["inventory_id"]]].append((r["rental_date"], stop, r["inventory_id"]))
    want = []
    for place, rentals in spans.items():
        peak, at = 0, None
        for now in sorted({start for start, _, _ in rentals}):
            out = len({copy for start, stop, copy in rentals if start <= now < stop})
            if out > peak:
                peak, at = out, now
        want.append((*place, copies[place], peak, at))
    assert_same_rows(jobs.peak_copies_out(spark, sf001).collect(), want)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_report_slowdowns(spark, folder):
    root = data_dir(folder)
    assert_same_rows(jobs.report_slowdowns(spark, root).collect(), duck(root, audit.REPORT_SLOWDOWNS_SQL))
