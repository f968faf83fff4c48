"""SimHash near-duplicates through an inverted index of fingerprint bytes.

Two 64-bit fingerprints that differ in at most ``max_bits`` (3) bits agree in at
least five of their eight bytes. The index therefore lists fingerprints by byte
values at fixed positions, a pair that meets there has its equal bytes tallied,
and pairs below the guaranteed five are dropped before the bits are compared.

A list for one byte would hold 1/256 of all fingerprints, and its pairs would
grow with the square of the corpus. The lists are keyed by four positions at
once instead. The 14 groups in ``POSITION_GROUPS`` cover every set of five equal
bytes, so no pair is lost, and a list holds one fingerprint in four billion.

Equal fingerprints are merged before indexing: any number of copies is one entry.
Many near copies can still crowd one list. In a list of over ``CROWDED`` entries the
pairs are not enumerated. Two fingerprints with at most three differing bits have a
value between them that is one bit from one and two bits from the other, so every
entry is joined to the values around it, and all that meet at a value are linked to
one entry next to it. That keeps the groups exactly, with rows in proportion to the list.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import text_struct, unused_name
from marquee.operators import connected_components

BYTES = 8
# Quadruples of positions whose numbers 0-7 cancel out under exclusive or, with their
# complements: any three positions lie in exactly one of the 14, so any five hold one.
POSITION_GROUPS = [q for q in combinations(range(BYTES), 4) if q[0] ^ q[1] ^ q[2] ^ q[3] == 0]
CROWDED = 1000

_LOW_BITS = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set, least significant first."""
    rows = np.zeros((-(-len(hashes) // 255), 255), np.uint64)
    rows.ravel()[:len(hashes)] = hashes
    counts = np.empty((BYTES, 8), np.int64)
    for bit in range(8):
        # Eight counters of one byte each; 255 summands cannot overflow them.
        packed = ((rows >> np.uint64(bit)) & _LOW_BITS).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = packed.astype("<u8").view(np.uint8).reshape(-1, BYTES).sum(axis=0)
    return counts.ravel()


def _simhash(text: str, shingle: int) -> int:
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest = partial(xxhash.xxh64_digest, seed=42)
    hashes = np.frombuffer(b"".join(map(digest, map(b" ".join, runs))), ">u8").astype(np.uint64)
    majority = _bit_counts(hashes) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """The id and ``simhash`` (long) of every document. ASCII letters are
    lower-cased, words are split at ASCII white space, repeated shingles count
    each time, and a text without words has fingerprint zero."""
    simhash = text_struct(lambda: lambda text: (_simhash(text, shingle),), "simhash long")
    return (documents.select(F.col(id_col), simhash(F.col(text_col)).alias("_r"))
            .select(id_col, "_r.simhash"))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _index(entries: DataFrame) -> DataFrame:
    """``(list, key, id, simhash)``: each entry once for every group of positions."""
    keys = [F.struct(F.lit(number).alias("list"),
                     F.col("simhash").bitwiseAND(
                         F.lit(_signed(sum(0xFF << 8 * position for position in group)))).alias("key"))
            for number, group in enumerate(POSITION_GROUPS)]
    return entries.select("id", "simhash", F.explode(F.array(*keys)).alias("k")).select("k.*", "id", "simhash")


def _pairs(index: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of a list, their equal bytes tallied first and their bits compared last."""
    left = index.select("list", "key", F.col("id").alias("a"), F.col("simhash").alias("x"))
    right = index.select("list", "key", F.col("id").alias("b"), F.col("simhash").alias("y"))
    differing = F.col("x").bitwiseXOR(F.col("y"))
    equal_bytes = sum((differing.bitwiseAND(F.lit(_signed(0xFF << 8 * i))) == 0).cast("int")
                      for i in range(BYTES))
    return (left.alias("p").join(right.alias("q"),
                                 (F.col("p.list") == F.col("q.list")) & (F.col("p.key") == F.col("q.key"))
                                 & (F.col("x") < F.col("y")) & (equal_bytes >= BYTES - max_bits)
                                 & (F.bit_count(differing) <= max_bits))
            .select("a", "b"))


def _stars(index: DataFrame, max_bits: int) -> DataFrame:
    """Links of crowded lists: entries around a value, each to one entry close to it."""
    close, wide = max_bits // 2, max_bits - max_bits // 2
    flips = []
    for group in POSITION_GROUPS:
        free = [8 * p + bit for p in range(BYTES) if p not in group for bit in range(8)]
        flips.append(F.array(*(F.lit(_signed(sum(1 << bit for bit in chosen)))
                               for n in range(wide + 1) for chosen in combinations(free, n))))
    around = (index.withColumn("flip", F.explode(F.get(F.array(*flips), F.col("list"))))
              .select("list", "id", F.col("simhash").bitwiseXOR(F.col("flip")).alias("value"),
                      (F.bit_count("flip") <= close).alias("close")))
    centres = (around.where("close").groupBy("list", "value").agg(F.min("id").alias("a")))
    return around.join(centres, ["list", "value"]).where("a <> id").select("a", F.col("id").alias("b"))


def links(entries: DataFrame, max_bits: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``(a, b)`` of entry ids whose fingerprints differ in at most ``max_bits``
    bits: all of them, save that lists of over ``crowded`` entries give only as many
    as connect the same entries. ``entries`` has one row ``(id, simhash)`` per
    distinct fingerprint."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the position groups guarantee a common list up to 3 differing bits only")
    index = _index(entries)
    full = (index.groupBy("list", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowded)
            .select("list", "key").checkpoint())
    return (_pairs(index.join(full, ["list", "key"], "left_anti"), max_bits)
            .unionByName(_stars(index.join(full, ["list", "key"], "left_semi"), max_bits)).distinct())


def _grouped(documents: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """``(id, text_hash, simhash, least, component)`` of every row; ``least`` is the
    smallest id of the component. Fingerprints are the nodes, so neither repeated nor
    null ids join or part groups."""
    keyed = documents.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")).alias("_k"),
                             F.col(text_col).alias("_text"))
    prints = fingerprints(keyed, "_k", "_text", shingle).select("_k.*", "simhash").checkpoint()
    entries = prints.groupBy("simhash").agg(F.min("id").alias("own")).checkpoint()
    groups = connected_components(links(entries.select(F.col("simhash").alias("id"), "simhash"), max_bits), "a", "b")
    linked = entries.join(groups.select(F.col("node").alias("simhash"), "component"), "simhash")
    members = (linked.select("simhash", "component")
               .join(linked.groupBy("component").agg(F.min("own").alias("least")), "component"))
    known = (entries.join(members, "simhash", "left")
             .select("simhash", F.coalesce("least", "own").alias("least"),
                     F.coalesce("component", "simhash").alias("component")))
    return prints.join(known, "simhash")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``documents``: the id, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id reachable over fingerprints that differ in at
    most ``max_bits`` bits; null where all ids of the group are."""
    return (_grouped(documents, id_col, text_col, shingle, max_bits)
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                    F.col("least").alias("component_id")))


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents, all columns kept, with one row of each near-duplicate group: that
    with the smallest id, null ids last. Rows that repeat its id and text go as well."""
    keys = (_grouped(documents, id_col, text_col, shingle, max_bits)
            .groupBy("component", F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash").alias("key"))
            .agg(F.count(F.lit(1)).alias("n")))
    first = keys.groupBy("component").agg(F.min("key").alias("first"))
    # What is not simply kept: keys to drop, and kept ones that several rows have.
    names = [unused_name(documents, name) for name in ("_id", "_hash", "_keep", "_text_hash")]
    kept_id, kept_hash, keep, text_hash = names
    marked = (keys.join(first, "component").withColumn(keep, F.col("key") == F.col("first"))
              .where((F.col("n") > 1) | ~F.col(keep))
              .select(F.col("key.id").alias(kept_id), F.col("key.text_hash").alias(kept_hash), keep).checkpoint())
    texts = documents.withColumn(text_hash, F.xxhash64(text_col))
    same = F.col(id_col).eqNullSafe(F.col(kept_id)) & (F.col(text_hash) == F.col(kept_hash))
    repeated = texts.join(marked.where(keep), same, "left_semi").dropDuplicates([id_col, text_hash])
    return texts.join(marked, same, "left_anti").unionByName(repeated).drop(text_hash)
