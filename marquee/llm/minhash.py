"""MinHash near-duplicates with tensored banding.

A document is the set of its runs of five words. Banding needs many keys of several
minhashes each, one per table. Here the keys are combined: ``HALVES`` short collections of
minhashes are computed, and every pair of them makes the key of one table. 36 tables then
need 18 minhashes, not 144, and documents meet in some table exactly if two of
their nine collections agree.

Documents with equal sets are merged first. Documents that meet in buckets form a group, and
its members are compared on their full sets. A group of up to ``CROWDED`` members and ``ROOM``
runs is compared in one task.

Near copies of one text, or a passage that many texts hold, make larger groups. Their members
are compared by what sets them apart: the runs in which a member differs from the usual set,
that is, the runs most members hold. Of two documents that largely agree, either both also agree
with the most usual member, or they differ from the usual set in a common run. So every member
is compared with the most usual one, and the members that share a difference form a smaller
group, in which the same is done again. A difference is shared by half of a group at most, so
this ends soon, and no link between two parts of a group is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import text_struct
from marquee.operators import connected_components
from marquee.operators.lookup import lookup, measured

HALVES = 9
HALF_WIDTH = 2
CROWDED = 4000
ROOM = 4_000_000
PARITY_BITS = 2048

# Odd multipliers, from the golden ratio; each orders the hashes of a set anew.
_ORDERS = np.array([(0x9E3779B97F4A7C15 * (2 * i + 1) * (2 * i + 1) | 1) % 2 ** 64
                    for i in range(1, HALVES * HALF_WIDTH + 1)], np.uint64)


def shingle_set(text: str, shingle: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``shingle`` words; a shorter text is one run."""
    words = text.encode("utf-8").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = partial(xxhash.xxh64_digest, seed=7)
    return np.unique(np.frombuffer(b"".join(map(digest, map(b" ".join, runs))), "<u8"))


def _mixed(hashes: np.ndarray, order: np.uint64) -> np.ndarray:
    hashes = hashes * order
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _sketch(text: str, shingle: int) -> tuple:
    hashes = shingle_set(text, shingle)
    if not len(hashes):
        return 0, None, []
    least = np.array([_mixed(hashes, order).min() for order in _ORDERS]).reshape(HALVES, HALF_WIDTH)
    halves = [int(np.frombuffer(xxhash.xxh64_digest(half.tobytes(), seed=n), "<i8")[0]) for n, half in enumerate(least)]
    return len(hashes), xxhash.xxh3_128_hexdigest(hashes.tobytes()), halves


def _buckets(entries: DataFrame) -> DataFrame:
    """``(bucket, entry)``: every entry in one bucket of each table."""
    keys = [F.xxhash64(F.lit(i), F.lit(j), F.get("halves", F.lit(i)), F.get("halves", F.lit(j)))
            for i, j in combinations(range(HALVES), 2)]
    return entries.select("entry", F.explode(F.array(*keys)).alias("bucket"))


def linked_sets(sizes: np.ndarray, runs: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the place of the first set reachable over sets that share ``percent`` of their union.

    ``runs`` has the sets, or the differences of each to one common set; ``sizes`` those of the sets.
    """
    # Each run flips one bit, so sets differ in at least as many runs as their bits do.
    places = [(r.view(np.uint64) % PARITY_BITS).astype(np.int64) for r in runs]
    parity = np.array([np.packbits((np.bincount(p, minlength=PARITY_BITS) & 1).astype(np.uint8)).view(np.uint64)
                       for p in places])
    first = np.arange(len(runs))
    for i in range(1, len(runs)):
        room = (sizes[:i] + sizes[i]) * (100 - percent) // (100 + percent)
        apart = np.bitwise_count(parity[:i] ^ parity[i]).sum(axis=1, dtype=np.int64)
        near = np.flatnonzero(apart <= room)
        for j in near[np.argsort(apart[near])]:
            if first[i] != first[j]:
                common = len(np.intersect1d(runs[i], runs[j], assume_unique=True))
                if len(runs[i]) + len(runs[j]) - 2 * common <= room[j]:
                    low, high = sorted((first[i], first[j]))
                    first[first == high] = low
    return first


def _compared(members: DataFrame, percent: int, runs_of: Callable[[pd.DataFrame], list[np.ndarray]]) -> DataFrame:
    """``(component, entry)`` of every member of a bucket that is linked to another one there."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        first = linked_sets(rows["size"].to_numpy(np.int64), runs_of(rows), percent)
        entries = rows["entry"].to_numpy()
        linked = np.bincount(first, minlength=len(first))[first] > 1
        return pd.DataFrame({"component": entries[first][linked], "entry": entries[linked]})

    return members.groupBy("bucket").applyInPandas(compare, "component long, entry long")


def _agree(size: str, runs: str, other_size: str, other_runs: str, percent: int) -> Column:
    """Whether sets share ``percent`` of their union, from their differences to one common set."""
    apart = F.size(runs) + F.size(other_runs) - 2 * F.size(F.array_intersect(runs, other_runs))
    sizes = F.col(size) + F.col(other_size)
    return (sizes - apart) * 100 >= (sizes + apart) * percent


def _from_usual(members: DataFrame, percent: int) -> DataFrame:
    """``members`` with ``runs`` replaced by the differences from their bucket's usual set, and
    ``centre``, the most usual member, and ``linked``, whether the two largely agree."""
    held = members.select("bucket", F.explode("runs").alias("run")).groupBy("bucket", "run").agg(
        F.count(F.lit(1)).alias("holders")).where("holders > 1")
    most = F.when(F.col("holders") * 2 > F.col("n"), F.col("run"))
    usual = (members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).join(held, "bucket", "left")
             .groupBy("bucket").agg(F.collect_list(most).alias("usual")))
    apart = (lookup(members, usual, ["bucket"])
             .withColumn("runs", F.concat(F.array_except("runs", "usual"), F.array_except("usual", "runs")))
             .drop("usual").checkpoint())
    # The least of this is as close to any two members without a common difference as they are to each other.
    excess = F.size("runs") * (100 + percent) - F.col("size") * (100 - percent)
    centres = (apart.groupBy("bucket").agg(F.min(F.struct(excess.alias("excess"), "entry", "size", "runs")).alias("c"))
               .select("bucket", F.col("c.entry").alias("centre"), F.col("c.size").alias("centre_size"),
                       F.col("c.runs").alias("centre_runs")))
    return measured(lookup(apart, centres, ["bucket"])
                    .withColumn("linked", _agree("size", "runs", "centre_size", "centre_runs", percent))
                    .drop("centre_size", "centre_runs"))


def _by_difference(members: DataFrame, percent: int) -> DataFrame:
    """``(bucket, entry, size, runs, linked, n, held)``: a bucket for each shared difference, with
    its ``n`` members, which hold ``held`` runs."""
    runs = members.select("bucket", "entry", "size", "linked", F.size("runs").alias("apart"),
                          F.explode("runs").alias("run"))
    # Members linked to the centre are connected already, so what only they share is not needed.
    holders = (runs.groupBy("bucket", "run").agg(F.count(F.lit(1)).alias("holders"), F.bool_and("linked").alias("done"))
               .where("holders > 1 AND NOT done").drop("done"))
    shared = lookup(runs, holders, ["bucket", "run"])
    # Sets that share enough share one of this many rarest differences; those not needed come first.
    place = F.row_number().over(Window.partitionBy("bucket", "entry").orderBy("holders", "run"))
    alone = F.col("apart") - F.count(F.lit(1)).over(Window.partitionBy("bucket", "entry"))
    first = F.floor(F.col("size") * (100 - percent) / percent) + 1
    listed = (shared.withColumn("place", place + alone).where(F.col("place") <= first)
              .select("bucket", "entry", F.xxhash64("bucket", "run").alias("part")))
    placed = (listed.join(members.select("bucket", "entry", "size", "runs", "linked"), ["bucket", "entry"])
              .drop("bucket").withColumnRenamed("part", "bucket").checkpoint())
    # Of buckets with the same members one is enough.
    parts = (placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("runs")).alias("held"),
                                          F.bool_and("linked").alias("done"),
                                          F.bit_xor(F.xxhash64("entry")).alias("members"),
                                          F.min("entry").alias("least"))
             .where("n > 1 AND NOT done").groupBy("n", "held", "members", "least").agg(F.min("bucket").alias("bucket")))
    return measured(lookup(placed, parts.select("bucket", "n", "held"), ["bucket"]))


def crowd_links(members: DataFrame, percent: int, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``(a, b)`` that connect whatever links between all members of a bucket would connect.

    ``members`` has ``(bucket, entry, size, runs)``, with all runs of each entry. Every link has
    been confirmed on the whole sets. Parts of up to ``crowded`` members are compared in one task.
    """
    links = members.select(F.col("entry").alias("a"), F.col("entry").alias("b")).limit(0)
    while not (members := measured(members)).isEmpty():
        members = _from_usual(members, percent)
        links = links.unionByName(members.where("linked AND entry != centre")
                                  .select(F.col("centre").alias("a"), F.col("entry").alias("b")))
        parts = _by_difference(members, percent)
        large = (F.col("n") > crowded) | (F.col("held") > ROOM)
        pairs = _compared(parts.where(~large), percent, lambda rows: list(rows["runs"]))
        links = links.unionByName(pairs.where("component != entry")
                                  .select(F.col("component").alias("a"), F.col("entry").alias("b")))
        members = parts.where(large).select("bucket", "entry", "size", "runs")
    return measured(links.distinct())


def _marked(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """``rows`` without most of those whose ``keys`` are not in ``wanted``, before they are moved.

    The hash of every key wanted sets one of 2^24 bits, so what each task needs is small at any size.
    """
    place = F.shiftrightunsigned(F.xxhash64(*keys), 40)
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    bits = (wanted.select(word.alias("__word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("__bit"))
            .groupBy("__word").agg(F.bit_or("__bit").alias("__bits")))
    return (rows.withColumn("__word", word).join(F.broadcast(bits), "__word")
            .where(F.call_function("getbit", F.col("__bits"), bit) == 1).drop("__word", "__bits"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per row of ``documents``: the id, ``n_shingles`` (size of its set),
    ``component_id``, the smallest id reachable over documents whose sets share at least
    ``percent`` of their union, and ``kept``, whether that is the document itself.

    ASCII letters are lower-cased and words split at ASCII white space. A text of fewer than
    ``shingle`` words is one run; a null text or one without words is linked with nothing.
    """
    sketch = text_struct(lambda: lambda text: _sketch(text, shingle), "size int, digest string, halves array<long>")
    prints = (documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                               sketch(F.col(text_col)).alias("s"))
              .select("id", "text_hash", "s.*").checkpoint())
    entries = (prints.where("size > 0").groupBy("digest")
               .agg(F.min("id").alias("own"), F.min(F.struct("id", "text_hash")).alias("sample"),
                    F.first("size").alias("size"), F.first("halves").alias("halves"))
               .withColumn("entry", F.monotonically_increasing_id()).checkpoint())
    buckets = _buckets(entries)
    shared = (buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("entry").alias("least"))
              .where("n > 1").checkpoint())
    met = lookup(buckets, shared, ["bucket"], sizes="n").where("least != entry").select("least", "entry").distinct()
    members = (entries.select("entry", "size", "sample.*")
               .join(connected_components(met, "least", "entry")
                     .select(F.col("node").alias("entry"), F.col("component").alias("bucket")), "entry").checkpoint())
    # There is at most one such group for every CROWDED members or ROOM runs.
    large = (members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("held"))
             .where((F.col("n") > CROWDED) | (F.col("held") > ROOM)).select("bucket").checkpoint())

    def with_text(members: DataFrame) -> DataFrame:
        texts = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"),
                                 F.xxhash64(text_col).alias("hash"))
        texts = _marked(texts, members.select(F.col("text_hash").alias("hash")), "hash")
        same = F.col("doc").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("text_hash"))
        return (texts.join(members, same).select("bucket", "entry", "size", "text")
                .repartition("bucket").dropDuplicates(["bucket", "entry"]))

    groups = _compared(with_text(members.join(F.broadcast(large), "bucket", "left_anti")), percent,
                       lambda rows: [shingle_set(text, shingle) for text in rows["text"]])
    if not large.isEmpty():
        runs = text_struct(lambda: lambda text: (shingle_set(text, shingle).view(np.int64),), "runs array<long>")
        sets = (with_text(members.join(F.broadcast(large), "bucket"))
                .select("bucket", "entry", "size", runs("text").alias("r")).select("bucket", "entry", "size", "r.runs"))
        links = connected_components(crowd_links(sets, percent, CROWDED), "a", "b")
        groups = groups.unionByName(links.select("component", F.col("node").alias("entry")))
    linked = entries.join(groups, "entry", "left").checkpoint()
    least = linked.where("component IS NOT NULL").groupBy("component").agg(F.min("own").alias("least"))
    labels = (linked.join(least, "component", "left")
              .select("digest", F.coalesce("least", "own").alias("component_id")).checkpoint())
    return (lookup(prints.select("id", "size", "digest"), labels, ["digest"], "left")
            .withColumn("component_id", F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")))
            .select(F.col("id").alias(id_col), F.col("size").cast("long").alias("n_shingles"), "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
