"""Streaming and incremental jobs: restart from saved progress, compare final state."""

from __future__ import annotations

import os
import shutil
import time
from datetime import datetime, timedelta
from decimal import Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from marquee import jobs
from marquee.plans import rentals, revenue
from marquee.sources import SCHEMAS, StoreTables
from marquee.streaming import jobs as streams
from marquee.streaming import merge
from tests import plain
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

PARTS = 5


def split_extract(root: str, table: str, dest, parts: int = PARTS) -> list[str]:
    """Cut an extract into ``parts`` files in stored order, with rising modification times."""
    data = pq.read_table(f"{root}/{table}.parquet")
    step = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:05d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        t = time.time() - 1000 + i
        os.utime(path, (t, t))
        files.append(path)
    return files


def staged_run(tmp_path, root, table, run):
    """Run ``run(source)`` with 3 of 5 arrival files, then again after the rest arrive."""
    arrived = tmp_path / "arrived"
    staging = tmp_path / "staging"
    arrived.mkdir()
    staging.mkdir()
    files = split_extract(root, table, str(staging))
    for f in files[:3]:
        shutil.copy2(f, arrived)
    run(str(arrived))
    for f in files[3:]:
        shutil.copy2(f, arrived)
    return run(str(arrived))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payment_dedup_stream(spark, tmp_path, folder):
    root = data_dir(folder)
    out = str(tmp_path / "job")
    got = staged_run(tmp_path, root, "payment",
                     lambda src: streams.payment_dedup(spark, src, out, max_files_per_trigger=1))
    rows = got.collect()
    assert_same_rows(rows, duck(root, "SELECT DISTINCT * FROM payment"))
    assert len({r.payment_id for r in rows}) == len(rows)


def test_category_revenue_stream(spark, tmp_path):
    root = data_dir("odd")
    out = str(tmp_path / "job")
    tables = StoreTables(spark, root)
    got = staged_run(tmp_path, root, "payment", lambda src: streams.category_revenue(
        spark, src, tables, out, max_files_per_trigger=1))
    assert_same_rows(got.collect(), plain.category_revenue_once(root))


def test_most_rented_titles_stream(spark, tmp_path):
    root = data_dir("sf0.01")
    out = str(tmp_path / "job")
    tables = StoreTables(spark, root)
    got = staged_run(tmp_path, root, "rental", lambda src: streams.most_rented_titles(
        spark, src, tables, out, max_files_per_trigger=1))
    assert_same_rows(got.collect(), plain.most_rented_titles(root))


def test_rentals_per_category_hour_stream(spark, tmp_path):
    # Hour windows are released by a watermark, which needs rows in recording order.
    root = data_dir("sf0.01")
    out = str(tmp_path / "job")
    tables = StoreTables(spark, root)
    got = staged_run(tmp_path, root, "rental", lambda src: streams.rentals_per_category_hour(
        spark, src, tables, out, max_files_per_trigger=1))
    assert_same_rows(got.collect(), duck(root, streams.RENTALS_PER_CATEGORY_HOUR_SQL))


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_store_daily_revenue_stream(spark, tmp_path, folder):
    root = data_dir(folder)
    out = str(tmp_path / "job")
    tables = StoreTables(spark, root)
    got = staged_run(tmp_path, root, "payment", lambda src: streams.store_daily_revenue(
        spark, src, tables, out, max_files_per_trigger=1))
    rows = got.collect()
    assert_same_rows(rows, duck(root, revenue.STORE_DAILY_REVENUE_SQL))
    final = spark.read.parquet(f"{out}/final").collect()
    assert len({(r.store_id, r.day) for r in final}) == len(final)


def test_store_days_keep_only_payments_of_open_days(spark, tmp_path):
    def at(day: str) -> datetime:
        return datetime.fromisoformat(f"{day} 12:00:00")

    def arrive(part: int, *rows) -> None:
        (spark.createDataFrame([(i, 1, 1, 1, Decimal("2.50"), at(paid), at(seen)) for i, paid, seen in rows],
                               SCHEMAS["payment"]).coalesce(1).write.parquet(f"{tmp_path}/arrived/{part}"))

    tables = SimpleNamespace(
        rental=spark.createDataFrame([(1, None, 1, 1, None, 1, None)], SCHEMAS["rental"]),
        inventory=spark.createDataFrame([(1, 1, 7, None)], SCHEMAS["inventory"]))
    out = f"{tmp_path}/job"
    arrive(0, (1, "2024-01-01", "2024-01-01"), (2, "2024-05-01", "2024-05-01"), (3, "2024-05-02", "2024-05-02"))
    streams.store_daily_revenue(spark, f"{tmp_path}/arrived/*", tables, out)
    assert not os.path.exists(f"{out}/checkpoint/state")
    assert {r.payment_id for r in spark.read.parquet(f"{out}/waiting/0").collect()} == {2, 3}
    # A copy of a waiting payment, and a late one.
    arrive(1, (2, "2024-05-01", "2024-06-01"), (4, "2024-05-01", "2024-06-02"), (5, "2024-07-01", "2024-07-01"))
    got = streams.store_daily_revenue(spark, f"{tmp_path}/arrived/*", tables, out)
    assert {(r.store_id, str(r.day), r.payments, str(r.revenue)) for r in got.collect()} == {
        (7, "2024-01-01", 1, "2.50"), (7, "2024-05-01", 2, "5.00"), (7, "2024-05-02", 1, "2.50"),
        (7, "2024-07-01", 1, "2.50")}
    assert {str(r.day) for r in spark.read.parquet(f"{out}/final").collect()} == {"2024-01-01", "2024-05-01"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_merge(spark, tmp_path, folder):
    root = data_dir(folder)
    tables = StoreTables(spark, root)
    base = str(tmp_path / "merge")
    merge.merge_daily_payments(spark, tables, base, days_per_job=400, max_jobs=2)
    partial = merge.current_target(spark, base).count()
    got = merge.merge_daily_payments(spark, tables, base, days_per_job=400)
    want = duck(root, revenue.FILM_REVENUE_SQL)
    assert partial <= len(want)
    assert_same_rows(got.collect(), want)
    again = merge.merge_daily_payments(spark, tables, base)
    assert_same_rows(again.collect(), want)


def _forget_last_commit(checkpoint: str) -> None:
    """Make the last batch look unfinished, as after a crash between its sink and its commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


@pytest.mark.parametrize("job", ["store_daily_revenue", "rentals_per_category_hour",
                                 "payment_dedup", "rental_sessions"])
def test_replayed_batch_counts_once(spark, tmp_path, job):
    root = data_dir("sf0.01")
    out = str(tmp_path / "job")
    tables = StoreTables(spark, root)
    table = "rental" if job in ("rentals_per_category_hour", "rental_sessions") else "payment"
    arrived, staging = tmp_path / "arrived", tmp_path / "staging"
    arrived.mkdir()
    staging.mkdir()
    files = split_extract(root, table, str(staging))

    def run():
        src = str(arrived)
        if job == "payment_dedup":
            return streams.payment_dedup(spark, src, out, max_files_per_trigger=1)
        if job == "rental_sessions":
            return streams.rental_sessions(spark, src, out, max_files_per_trigger=1)
        return getattr(streams, job)(spark, src, tables, out, max_files_per_trigger=1)

    for f in files[:3]:
        shutil.copy2(f, arrived)
    run()
    _forget_last_commit(f"{out}/checkpoint")
    for f in files[3:]:
        shutil.copy2(f, arrived)
    got = run().collect()
    want = {
        "store_daily_revenue": revenue.STORE_DAILY_REVENUE_SQL,
        "rentals_per_category_hour": streams.RENTALS_PER_CATEGORY_HOUR_SQL,
        "payment_dedup": "SELECT DISTINCT * FROM payment",
        "rental_sessions": rentals.RENTAL_SESSIONS_SQL,
    }[job]
    assert_same_rows(got, duck(root, want))


def test_merge_resumes_after_unrecorded_version(spark, tmp_path):
    root = data_dir("sf0.01")
    tables = StoreTables(spark, root)
    base = str(tmp_path / "merge")
    merge.merge_daily_payments(spark, tables, base, days_per_job=500, max_jobs=1)
    # A crash after writing the next version but before recording it: a stray version.
    spark.createDataFrame([(1, "stray", 999, None)], merge._TARGET).write.parquet(f"{base}/target/v=2")
    got = merge.merge_daily_payments(spark, tables, base, days_per_job=500)
    assert_same_rows(got.collect(), duck(root, revenue.FILM_REVENUE_SQL))


def test_merge_skips_days_done_out_of_order(spark, tmp_path):
    from pyspark.sql import functions as F

    everything = StoreTables(spark, data_dir("sf0.01"))
    dates = [r.d for r in everything.payment.select(F.to_date("last_update").alias("d")).distinct()
             .orderBy("d").collect()]
    middle = everything.payment.where(F.to_date("last_update") == F.lit(dates[len(dates) // 2]))
    tables = {name: everything.table(name) for name in ("film", "inventory", "rental")}
    merge.merge_daily_payments(spark, StoreTables(spark, None, {**tables, "payment": middle}), str(tmp_path))
    got = merge.merge_daily_payments(spark, everything, str(tmp_path))
    assert_same_rows(got.collect(), duck(data_dir("sf0.01"), revenue.FILM_REVENUE_SQL))


def test_jobs_before_any_data(spark, tmp_path):
    src = tmp_path / "arrived"
    src.mkdir()
    tables = StoreTables(spark, data_dir("sf0.001"))
    s = str(src)
    results = {
        "payment_dedup": streams.payment_dedup(spark, s, str(tmp_path / "a")),
        "category_revenue": streams.category_revenue(spark, s, tables, str(tmp_path / "b")),
        "most_rented_titles": streams.most_rented_titles(spark, s, tables, str(tmp_path / "c")),
        "rentals_per_category_hour": streams.rentals_per_category_hour(
            spark, s, tables, str(tmp_path / "d")),
        "store_daily_revenue": streams.store_daily_revenue(spark, s, tables, str(tmp_path / "e")),
        "rental_sessions": streams.rental_sessions(spark, s, str(tmp_path / "f")),
    }
    for name, df in results.items():
        assert df.count() == 0, name
    assert results["store_daily_revenue"].columns == ["store_id", "day", "payments", "revenue"]


@pytest.fixture(scope="module")
def shuffled(tmp_path_factory):
    """The rental and payment extracts stored newest first, beside the other tables."""
    root = tmp_path_factory.mktemp("shuffled")
    for table in ("inventory", "film_category", "category", "film"):
        shutil.copy2(f"{data_dir('sf0.01')}/{table}.parquet", root)
    for table in ("rental", "payment"):
        data = pq.read_table(f"{data_dir('sf0.01')}/{table}.parquet").sort_by([("last_update", "descending")])
        pq.write_table(data, f"{root}/{table}.parquet")
    return str(root)


@pytest.mark.parametrize("job, sql", [
    (jobs.stream_rentals_per_category_hour, streams.RENTALS_PER_CATEGORY_HOUR_SQL),
    (jobs.stream_store_daily_revenue, revenue.STORE_DAILY_REVENUE_SQL),
    (jobs.stream_rental_sessions, rentals.RENTAL_SESSIONS_SQL)])
def test_storage_order_does_not_matter(spark, shuffled, job, sql):
    import duckdb

    con = duckdb.connect()
    for table in ("inventory", "film_category", "category", "film", "rental", "payment"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{shuffled}/{table}.parquet')")
    want = con.execute(sql).fetchall()
    assert_same_rows(job(spark, shuffled).collect(), want)
    assert_same_rows(job(spark, shuffled).collect(), want)


def test_rentals_half_an_hour_apart_are_two_visits(spark, tmp_path):
    start = datetime(2024, 5, 1, 10)
    rows = [(1, start, 7), (2, start + timedelta(minutes=30), 7), (3, start + timedelta(minutes=59, seconds=59), 7)]
    (spark.createDataFrame(rows, "rental_id long, rental_date timestamp_ntz, customer_id long")
     .write.parquet(f"{tmp_path}/rental"))
    got = streams.rental_sessions(spark, f"{tmp_path}/rental", f"{tmp_path}/out").collect()
    assert sorted((r.session_start, r.rentals) for r in got) == [(start, 1), (start + timedelta(minutes=30), 2)]
