"""The command line lists jobs, shows a result and writes one."""

from __future__ import annotations

from marquee.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "run_all_reports" in listed


def test_writes_a_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "ratings")
    assert main(["count_by_rating", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        f"{sf0001}/film.parquet").select("rating").distinct().count()
