"""Reusable DataFrame operators; they know column names, not films.

* ``ranking``: competition ranks via value histograms, top-k per group.
* ``selection``: exact above-the-mean filters, union without duplicates,
  deduplication, consistent sampling by key.
* ``numbering``: global and per-group row numbers, running totals.
* ``sessions``: gap-based sessions over range-partitioned keys.
* ``sketches``: HLL distinct estimates, Misra-Gries heavy hitters.
* ``products``: the highest inner products between two tables of vectors.
* ``graph``: co-occurrence pairs, connected components, PageRank.
"""

from marquee.operators.graph import co_occurrence_pairs, connected_components, pagerank
from marquee.operators.numbering import number_rows, running_total
from marquee.operators.ranking import first_k_per_group, rank_desc, top_k, top_k_per_group
from marquee.operators.selection import above_mean, dedup_rows, sample_by_key, union_distinct
from marquee.operators.sessions import sessionize
from marquee.operators.sketches import distinct_estimate, heavy_hitters

__all__ = [
    "co_occurrence_pairs", "connected_components", "pagerank", "number_rows", "running_total",
    "first_k_per_group", "rank_desc", "top_k", "top_k_per_group", "above_mean", "dedup_rows",
    "sample_by_key", "union_distinct", "sessionize", "distinct_estimate", "heavy_hitters",
]
