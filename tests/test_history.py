"""The rental mart and the report history against SQL and month-by-month reports."""

from __future__ import annotations

import datetime

import pytest

from marquee import jobs
from marquee.plans import derived, history
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rental_mart(spark, folder):
    root = data_dir(folder)
    rows = jobs.build_rental_mart(spark, root).collect()
    assert_same_rows(rows, duck(root, history.RENTAL_MART_SQL))
    assert_same_rows(spark.table(history.RENTAL_MART).collect(), rows)


def test_a_version_of_another_length_is_not_published(spark, tmp_path):
    derived.publish_version(spark.range(3), "kept_version", str(tmp_path), 3)
    with pytest.raises(ValueError, match="expected 5"):
        derived.publish_version(spark.range(4), "kept_version", str(tmp_path), 5)
    assert spark.table("kept_version").count() == 3
    derived.publish_version(spark.range(5), "kept_version", str(tmp_path), 5)
    assert spark.table("kept_version").count() == 5
