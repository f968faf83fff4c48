"""Mix sources to target weights by Poisson replication, in SQL functions only.

A source's mean repetition rate is its target share of the output over its
present share. Each document draws its number of copies from the Poisson
distribution with that mean: a hash of seed, id and text gives a uniform number,
and the count is where the cumulative distribution passes it. Documents are then
repeated that often and all copies are shuffled over the whole output.

The draw needs no ranking and no state across documents, so a run repeats exactly,
and a source that holds most rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import exp, lgamma, log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import unused_name

OTHER = None


def poisson_steps(mean: float) -> tuple[int, list[float]]:
    """``(first, cumulative)``: P(count <= first + i) for the counts within twelve
    standard deviations of the mean; outside lies less than a double can tell."""
    spread = 12 * sqrt(mean) + 12
    first, last = max(0, int(mean - spread)), int(mean + spread)
    steps, total = [], 0.0
    for count in range(first, last + 1):
        total += exp(count * log(mean) - mean - lgamma(count + 1))
        steps.append(total)
    return first, steps


def _uniform(*key: Column | str) -> Column:
    """A number in [0, 1) from the upper 53 bits of a hash."""
    return F.shiftrightunsigned(F.xxhash64(*key), 11) * F.lit(2.0 ** -53)


def source_rates(documents: DataFrame, weights: Mapping[str, float], other_weight: float,
                 epochs: float = 1.0, source_col: str = "source",
                 text_col: str = "text") -> dict[str | None, float]:
    """Mean repetitions of each named source; ``OTHER`` is every source not named.

    Shares are measured in characters. The weights of sources without any text
    are spread over the others, and the output has ``epochs`` times the input's
    characters on average.
    """
    named = F.when(F.col(source_col).isin(list(weights)), F.col(source_col))
    sizes = {row.s: row.n for row in
             documents.groupBy(named.alias("s"))
             .agg(F.sum(F.length(text_col)).alias("n")).collect() if row.n}
    target = {s: other_weight if s is OTHER else weights[s] for s in sizes}
    if any(w < 0 for w in target.values()):
        raise ValueError("weights must not be negative")
    scale = epochs * sum(sizes.values()) / (sum(target.values()) or 1.0)
    return {s: scale * target[s] / size for s, size in sizes.items()}


def mix_sources(documents: DataFrame, weights: Mapping[str, float], other_weight: float,
                epochs: float = 1.0, seed: int = 42, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, each repeated by its Poisson count (often
    zero) and globally shuffled.

    Sources without text, and any null source that is not covered by
    ``other_weight``, have rate zero. Rows that repeat both id and text share
    one draw.
    """
    rates = source_rates(documents, weights, other_weight, epochs, source_col, text_col)
    draw = _uniform(F.lit(seed), F.col(id_col), F.col(text_col))

    def count(rate: float) -> Column:
        if rate == 0:
            return F.lit(0)
        first, steps = poisson_steps(rate)
        return F.lit(first) + F.size(F.filter(F.lit(steps), lambda step: step <= draw))

    copies = count(rates.get(OTHER, 0.0))
    for source, rate in rates.items():
        if source is not OTHER:
            copies = F.when(F.col(source_col) == source, count(rate)).otherwise(copies)
    number, copy, place = (unused_name(documents, name) for name in ("_mix_copies", "_mix_copy", "_mix_place"))
    repeated = (documents.withColumn(number, copies).where(F.col(number) > 0)
                .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(number)))))
    at = F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(text_col), F.col(copy))
    return (repeated.withColumn(place, at).repartition(place).sortWithinPartitions(place)
            .drop(number, copy, place))
