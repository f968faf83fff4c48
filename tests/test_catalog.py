"""Reading order of titles."""

from __future__ import annotations

import random

from marquee.plans.catalog import titles_in_reading_order

IN_ORDER = ["", "(Untitled)", "12 Trails", "2 Trails", "Amber Harbor", "apex Harbor", "Echo Harbor", " Éclair Harbor ",
            "Electric Harbor", "strasse", "Straße", "Wild Trail", "WILD TRAIL", "Wild Trail 2"]


def test_accents_and_case_decide_after_letters(spark):
    rows = list(enumerate(IN_ORDER, 1)) + [(99, "Wild Trail 2")]
    random.Random(1).shuffle(rows)
    got = titles_in_reading_order(spark.createDataFrame(rows, "film_id long, title string")).collect()
    assert [(r.film_id, r.title) for r in sorted(got, key=lambda r: r.position)] == \
        [*enumerate(IN_ORDER, 1), (99, "Wild Trail 2")]
    assert sorted(r.position for r in got) == list(range(1, len(rows) + 1))
