"""The film catalogue in the order that readers expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import number_rows


def titles_in_reading_order(film: DataFrame) -> DataFrame:
    """Every film with its ``position``, from 1, in alphabetical order.

    Titles are compared without the spaces at their ends by the Unicode root collation:
    letters first, then accents, then case, lower before upper. Equal ones follow the
    binary order of the stored title, then the id. Ranges of titles are dealt to tasks, so
    the catalogue is never sorted in one place.
    """
    titles = film.select("film_id", "title", F.collate(F.trim("title"), "UNICODE").alias("reading"))
    return (number_rows(titles, ["reading", "title", "film_id"], "position")
            .select("film_id", "title", "position"))
