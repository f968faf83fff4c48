"""Whole runs, exports, widths, numbering, ingest and SQL text."""

from __future__ import annotations

import os

import pytest

from marquee import jobs
from marquee.plans import export
from marquee.plans.export import REPORTS, Report
from marquee.sources import TABLES, StoreTables
from marquee.sources.ingest import ingest_store_tables
from marquee.sources.jdbc import JdbcSettings
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck


def _work(tmp_path) -> str:
    return str(tmp_path / "work")


def test_run_reports_audit(spark, sf0001, tmp_path):
    tables = StoreTables(spark, sf0001)
    out = str(tmp_path / "out")
    audit = export.run_reports(spark, tables, out, _work(tmp_path)).collect()
    assert [a.question for a in audit] == [f"Exercise {i}" for i in range(1, 15)]
    assert all(a.status == "SUCCESS" and a.execution_time >= 0 for a in audit)
    for report, a in zip(REPORTS, audit):
        expected = getattr(jobs, report.name)(spark, sf0001).count()
        assert a.rows_returned == expected, report.label
        back = spark.read.parquet(f"{out}/{export.label_folder(report.label)}")
        assert back.count() == expected
        assert back.columns == report.build(spark, tables, _work(tmp_path)).columns
    totals = export.audit_totals(spark.read.parquet(f"{out}/_audit")).first()
    assert (totals.succeeded, totals.failed, totals.total) == (14, 0, 14)
    export.run_reports(spark, tables, out, _work(tmp_path))
    runs = export.audit_totals(spark.read.parquet(f"{out}/_audit_history")).collect()
    assert len(runs) == 2 and all((r.succeeded, r.total) == (14, 14) for r in runs)


def test_failing_report_is_isolated(spark, sf0001, tmp_path):
    def broken(s, t, w):
        raise RuntimeError("made-up failure for the test")

    reports = (REPORTS[0], Report("Exercise X", "broken", broken), REPORTS[2])
    audit = export.run_reports(spark, StoreTables(spark, sf0001), str(tmp_path / "o"),
                               _work(tmp_path), reports=reports).collect()
    assert [(a.status, a.rows_returned) for a in audit] == [
        ("SUCCESS", 5), ("FAILED", 0), ("SUCCESS", audit[2].rows_returned)]
    assert audit[1].execution_time == 0.0
    assert os.path.isdir(tmp_path / "o" / "Exercise_3")


def test_empty_result_keeps_header(spark, tmp_path):
    df = spark.createDataFrame([], "`Film Title` string, n bigint")
    for fmt in ("parquet", "csv"):
        path = str(tmp_path / fmt)
        assert export.write_dataset(df, path, fmt) == 0
        back = export.read_dataset(spark, path, df.schema, fmt)
        assert back.count() == 0 and back.columns == ["Film Title", "n"]
    first = [f for f in os.listdir(tmp_path / "csv") if f.endswith(".csv")]
    assert first and open(tmp_path / "csv" / first[0]).readline().strip() == "Film Title,n"


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip_keeps_text(spark, tmp_path, fmt):
    # Made-up values covering NULL, empty text, outer blanks, quotes and line breaks.
    rows = [(1, None), (2, ""), (3, "  padded  "), (4, 'say "hi"'), (5, "two\nlines"), (6, "a,b")]
    df = spark.createDataFrame(rows, "id int, `Mixed Case` string")
    path = str(tmp_path / fmt)
    assert export.write_dataset(df, path, fmt) == len(rows)
    back = export.read_dataset(spark, path, df.schema, fmt)
    assert sorted(back.collect()) == sorted(df.collect())


def test_export_report_datasets(spark, sf0001, tmp_path):
    got = export.export_reports(spark, StoreTables(spark, sf0001), str(tmp_path / "e"),
                                _work(tmp_path), fmt="csv").collect()
    assert [g.label for g in got] == [f"Exercise {i}" for i in range(1, 15)]
    assert got[0].columns == "Film Title,Daily Price"
    for report, g in zip(REPORTS, got):
        assert g.rows == getattr(jobs, report.name)(spark, sf0001).count()


def test_column_widths_cases(spark):
    cases = [(["ab"], 7), ([None], 7), ([], 7), (["x" * 10], 12), (["x" * 100], 60)]
    for values, width in cases:
        df = spark.createDataFrame([(v,) for v in values], "title string")
        assert export.column_widths(df).first().width == width, values


def test_film_widths_match_duckdb(spark, sf001):
    assert_same_rows(jobs.column_width_profile(spark, sf001).collect(),
                     duck(sf001, export.FILM_COLUMN_WIDTHS_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_number_banded_rows(spark, folder):
    root = data_dir(folder)
    got = jobs.number_banded_rows(spark, root).collect()
    assert_same_rows(got, duck(root, export.NUMBER_BANDED_ROWS_SQL))
    assert sorted(r.sheet_row for r in got) == list(range(2, len(got) + 2))


def test_banding_small(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "payment_id bigint")
    got = export.number_banded_rows(df).orderBy("sheet_row").collect()
    assert [(r.sheet_row, r.payment_id, r.banded) for r in got] == [
        (2, 1, True), (3, 2, False), (4, 3, True)]


def test_ingest_counts(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    counts = {r.table_name: r for r in ingest_store_tables(spark, odd, out).collect()}
    assert set(counts) == set(TABLES)
    for name in TABLES:
        r = counts[name]
        total, = duck(odd, f"SELECT count(*) FROM {name}")[0]
        first = spark.read.parquet(f"{odd}/{name}.parquet").columns[0]
        kept, = duck(odd, f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name} WHERE {first} IS NOT NULL)")[0]
        assert (r.rows_read, r.rows_written, r.rows_rejected) == (total, kept, total - kept), name
        assert spark.read.parquet(f"{out}/clean/{name}").count() == kept
        assert spark.read.parquet(f"{out}/quarantine/{name}").count() == total - kept
    again = {r.table_name: tuple(r) for r in ingest_store_tables(spark, odd, out).collect()}
    assert again == {k: tuple(v) for k, v in counts.items()}


def test_ingest_rejects_wrong_type(spark, tmp_path):
    path = tmp_path / "bad"
    spark.createDataFrame([("x",)], "category_id string").write.parquet(str(path / "category.parquet"))
    with pytest.raises(ValueError, match="category_id"):
        ingest_store_tables(spark, str(path), str(tmp_path / "o"), names=("category",))


def test_run_sql_text(spark, sf001):
    got = jobs.run_sql_text(spark, sf001).collect()
    want = duck(sf001, "SELECT c.name, count(fc.film_id) FROM category c JOIN film_category fc "
                       "ON c.category_id = fc.category_id GROUP BY c.name")
    assert_same_rows(got, want)


def test_sql_text_binds_parameters(spark, sf001):
    from marquee.plans.sql import run_sql_text
    df = run_sql_text(spark, StoreTables(spark, sf001),
                      "SELECT count(*) AS n FROM film WHERE length > :lo", {"lo": 100})
    assert df.first().n == duck(sf001, "SELECT count(*) FROM film WHERE length > 100")[0][0]


def test_jdbc_settings_come_from_configuration():
    # Made-up connection settings for the test.
    cfg = {"MARQUEE_JDBC_URL": "jdbc:postgresql://db.example:5432/store",
           "MARQUEE_JDBC_USER": "reader", "MARQUEE_JDBC_PASSWORD": "not-a-real-secret"}
    s = JdbcSettings.from_config(cfg)
    assert s.properties() == {"user": "reader", "password": "not-a-real-secret"}
    with pytest.raises(KeyError):
        JdbcSettings.from_config({})


def test_column_null_profile(spark, odd):
    got = {(r.table_name, r.column_name): r for r in jobs.column_null_profile(spark, odd).collect()}
    for name in ("payment", "film"):
        df = spark.read.parquet(f"{odd}/{name}.parquet")
        for c in df.columns:
            q = f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}) FROM {name}"
            rows, nulls, distinct = duck(odd, q)[0]
            r = got[(name, c)]
            assert (r.rows, r.nulls, r.distinct_values) == (rows, nulls, distinct), (name, c)


def test_null_profile_holds_one_column_at_a_time(spark, odd):
    plan = jobs.column_null_profile(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan


def test_bucketed_ingest_joins_without_shuffle(spark, sf001, tmp_path):
    from marquee.plans import revenue
    out = str(tmp_path / "ingest")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ingest_store_tables(spark, sf001, out, database="store_clean", buckets=buckets)
    tables = StoreTables.from_catalog(spark, "store_clean")
    df = revenue.film_revenue(tables.payment, tables.rental, tables.inventory, tables.film)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(rental_id" not in plan
    assert_same_rows(df.collect(), duck(sf001, revenue.FILM_REVENUE_SQL))


class _RecordingReader:
    """Stands in for spark.read: records JDBC calls and answers the bounds query."""

    def __init__(self):
        self.calls = []

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None,
             numPartitions=None, properties=None):
        self.calls.append(dict(url=url, table=table, column=column, lower=lowerBound,
                               upper=upperBound, parts=numPartitions, props=properties))
        outer = self

        class _Frame:
            def first(self):
                return (10, 1009)

        return _Frame() if len(outer.calls) == 1 else "payments"


def test_jdbc_reads_in_ranges_with_configured_credentials():
    from types import SimpleNamespace

    from marquee.sources.jdbc import read_table_jdbc
    reader = _RecordingReader()
    fake_spark = SimpleNamespace(read=reader)
    # Made-up connection settings for the test.
    settings = JdbcSettings("jdbc:postgresql://db.example/store", "reader", "not-a-real-secret")
    got = read_table_jdbc(fake_spark, settings, "payment", "payment_id", partitions=4,
                          schema="amount DECIMAL(5,2)")
    bounds, read = reader.calls
    assert "MIN(payment_id)" in bounds["table"] and "MAX(payment_id)" in bounds["table"]
    assert (read["table"], read["column"], read["lower"], read["upper"], read["parts"]) == (
        "payment", "payment_id", 10, 1010, 4)
    assert read["props"]["user"] == "reader" and read["props"]["customSchema"] == "amount DECIMAL(5,2)"
    assert got == "payments"
