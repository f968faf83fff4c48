"""Live views follow base-table changes; snapshots and session tables do not until rebuilt."""

from __future__ import annotations

from marquee.plans import derived


def _rows(spark, n):
    return spark.range(n).selectExpr("id AS film_id", "'t' AS title")


def test_live_view_follows_changes(spark):
    _rows(spark, 3).createOrReplaceTempView("lifecycle_base")
    view = derived.create_live_view(spark, "lifecycle_view", "SELECT * FROM lifecycle_base")
    assert view.count() == 3
    _rows(spark, 5).createOrReplaceTempView("lifecycle_base")
    assert spark.table("lifecycle_view").count() == 5


def test_snapshot_holds_until_rebuilt(spark, tmp_path):
    path = str(tmp_path / "snap")
    _rows(spark, 3).createOrReplaceTempView("snap_base")
    snap = derived.rebuild_snapshot(spark.table("snap_base"), "lifecycle_snap", path)
    assert snap.count() == 3
    _rows(spark, 5).createOrReplaceTempView("snap_base")
    assert spark.table("lifecycle_snap").count() == 3
    rebuilt = derived.rebuild_snapshot(spark.table("snap_base"), "lifecycle_snap", path)
    assert rebuilt.count() == 5
    again = derived.rebuild_snapshot(spark.table("snap_base"), "lifecycle_snap", path)
    assert again.count() == 5


def test_session_table_is_a_snapshot(spark):
    _rows(spark, 3).createOrReplaceTempView("session_base")
    table = derived.session_table(spark.table("session_base"), "lifecycle_session")
    assert table.count() == 3
    _rows(spark, 5).createOrReplaceTempView("session_base")
    assert spark.table("lifecycle_session").count() == 3
    derived.session_table(spark.table("session_base"), "lifecycle_session")
    assert spark.table("lifecycle_session").count() == 5
