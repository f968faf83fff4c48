"""Prefix trie of conversations: which openings are shared, and what sharing saves.

Conversations that start with the same turns share a path from the root. The trie
is never built in one place. It is cut at half depth, its halves are cut again, and
all parts of one height are treated together as rows of one table:

* The opening above a cut gets a name of fixed size, the combined hash of its turns.
  The lower half of a conversation needs only that name, not the turns above it. The
  recursion ends at ``BLOCK`` turns, which a window over one block numbers directly.
* A node is named by its opening, so grouping by name merges equal openings.
* Each node is owned by its member with the smallest id. The nodes a conversation owns
  form the lower end of its path; their total is grafted once onto every opening
  that the conversation passes, which gives the totals of all subtrees in one sum.

No task holds a whole conversation or all conversations of an opening.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators import number_rows
from marquee.operators.lookup import lookup

#: Turns that one window may hold; longer conversations are cut.
BLOCK = 64

NODE = ["depth", "hi", "lo"]
_WORD = r"[^\x20\x09-\x0D]+"


def read_turns(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
               role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(conv_id, place, turn_hi, turn_lo, n_words)``: the turns numbered from 0 in
    each conversation, with a 128-bit hash of role and text in place of the text.

    Turns are ordered by ``turn_col``, null first. Turns with the same number follow
    the order of their hashes, and repeated rows are turns of their own. Null roles
    and texts count as empty. Rows without a conversation id belong to none and are
    left out.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    turns = conversations.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
        F.xxhash64(role, text).alias("turn_hi"), F.xxhash64(text, role).alias("turn_lo"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"))
    return (number_rows(turns, ["turn", "turn_hi", "turn_lo"], "place", 0, ["conv_id"])
            .select("conv_id", "place", "turn_hi", "turn_lo", "n_words"))


def _carry(blocks: DataFrame, values: Sequence[str], total: Callable[[str], Column],
           add: Callable[[Column, Column], Column]) -> DataFrame:
    """``(conv_id, block, *values)``: what all earlier blocks of the conversation combine
    to, for conversations of several blocks. Each step cuts every part at half its height
    and hands the total of the upper half to the lower one."""
    blocks = blocks.join(blocks.where("block > 0").select("conv_id").distinct(), "conv_id", "left_semi").checkpoint()
    height = 1 << (blocks.agg(F.max("block")).first()[0] or 0).bit_length()
    carried = blocks.select("conv_id", "block", *[F.lit(0).cast("long").alias(v) for v in values])
    while height > 1:
        part, below = F.floor(F.col("block") / height), F.col("block") % height >= height // 2
        upper = (blocks.where(~below).groupBy("conv_id", part.alias("part"))
                 .agg(*[total(v).alias(f"{v}_above") for v in values]))
        carried = (carried.withColumn("part", part).join(upper, ["conv_id", "part"], "left")
                   .select("conv_id", "block",
                           *[F.when(below, add(F.col(v), F.coalesce(f"{v}_above", F.lit(0)))).otherwise(F.col(v))
                             .alias(v) for v in values]))
        height //= 2
    return carried


def _before(rows: DataFrame, place: str, values: Sequence[str], total: Callable[[str], Column],
            add: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` with ``<value>_before``: the combination over the earlier places of the conversation."""
    rows = rows.withColumn("block", F.floor(F.col(place) / BLOCK))
    earlier = Window.partitionBy("conv_id", "block").orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.select("*", *[F.coalesce(total(v).over(earlier), F.lit(0)).alias(f"{v}_inside") for v in values])
    above = _carry(rows.groupBy("conv_id", "block").agg(*[total(v).alias(v) for v in values]), values, total, add)
    above = above.select("conv_id", "block", *[F.col(v).alias(f"{v}_carried") for v in values])
    return (inside.join(above, ["conv_id", "block"], "left")
            .select(*[c for c in rows.columns if c != "block"],
                    *[add(F.col(f"{v}_inside"), F.coalesce(f"{v}_carried", F.lit(0))).alias(f"{v}_before")
                      for v in values]))


def name_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``(conv_id, depth, hi, lo, parent_hi, parent_lo, n_words)``: every opening of every
    conversation, named by ``depth``, ``hi`` and ``lo``, from the empty one at depth 0.

    ``turns`` is the result of ``read_turns`` or has its columns. ``conversations`` lists
    conversation ids that count even without turns.
    """
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    marks = turns.select("conv_id", "place", "n_words", F.xxhash64("place", "turn_hi", "turn_lo").alias("hi"),
                         F.xxhash64("turn_lo", "turn_hi", "place").alias("lo"))
    named = _before(marks, "place", ["hi", "lo"], F.bit_xor, lambda a, b: a.bitwiseXOR(b)).select(
        "conv_id", (F.col("place") + 1).alias("depth"), F.col("hi").bitwiseXOR(F.col("hi_before")).alias("hi"),
        F.col("lo").bitwiseXOR(F.col("lo_before")).alias("lo"), F.col("hi_before").alias("parent_hi"),
        F.col("lo_before").alias("parent_lo"), "n_words")
    nothing = F.lit(0).cast("long")
    root = ids.distinct().select("conv_id", nothing.alias("depth"), nothing.alias("hi"), nothing.alias("lo"),
                                 *[F.lit(None).cast("long").alias(c) for c in ("parent_hi", "parent_lo")],
                                 nothing.alias("n_words"))
    return named.unionByName(root).checkpoint()


def prefix_trie(openings: DataFrame) -> DataFrame:
    """One row per distinct opening of ``name_openings``.

    ``depth, hi, lo`` name it; ``conv_id`` is its smallest member and ``parent_conv_id``
    that of the opening one turn shorter (null at the root); ``n_convs`` counts members,
    ``n_children`` the openings one turn longer, ``n_leaves`` the openings below it, itself
    included, that nothing continues. ``saved_tokens`` sums, over the same openings, the
    words of the last turn for every member but one. Without conversations there is no row.
    """
    nodes = (openings.groupBy(*NODE)
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                  F.min("parent_hi").alias("parent_hi"), F.min("parent_lo").alias("parent_lo"),
                  F.max("n_words").alias("n_words")).checkpoint())
    parent = [(F.col("depth") - 1).alias("depth"), F.col("parent_hi").alias("hi"), F.col("parent_lo").alias("lo")]
    children = nodes.where("depth > 0").select(*parent).groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children"))
    owned = (nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
             .withColumn("leaves", (F.col("n_children") == 0).cast("long"))
             .withColumn("saved", (F.col("n_convs") - 1) * F.col("n_words")).checkpoint())
    grafts = owned.groupBy("conv_id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    below = (lookup(openings.select("conv_id", *NODE), grafts, ["conv_id"])
             .groupBy(*NODE).agg(F.sum("leaves").alias("all_leaves"), F.sum("saved").alias("all_saved")))
    # The owner's graft also holds the nodes it owns above this one.
    totals = (_before(owned, "depth", ["leaves", "saved"], F.sum, lambda a, b: a + b).join(below, NODE)
              .select(*NODE, "conv_id", "parent_hi", "parent_lo", "n_convs", "n_children",
                      (F.col("all_leaves") - F.col("leaves_before")).alias("n_leaves"),
                      (F.col("all_saved") - F.col("saved_before")).alias("saved_tokens")).checkpoint())
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("hi").alias("parent_hi"),
                         F.col("lo").alias("parent_lo"), F.col("conv_id").alias("parent_conv_id"))
    return (lookup(totals, above, ["depth", "parent_hi", "parent_lo"], "left")
            .select(*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each run of rows with one name."""
    name, digest = None, None
    for batch in batches:
        done = []
        for *key, conv_id in zip(*(batch[c].to_pylist() for c in (*NODE, "conv_id"))):
            if key == name:
                digest.update(b",%d" % conv_id)
                continue
            if name:
                done.append((*name, digest.hexdigest()))
            name, digest = key, hashlib.sha256(b"%d" % conv_id)
        yield _digest_rows(done)
    if name:
        yield _digest_rows([(*name, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([(c, pa.int64()) for c in NODE] + [("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def ending_digests(openings: DataFrame) -> DataFrame:
    """``(depth, hi, lo, ends_sha256)`` of the openings that are whole conversations: the
    SHA-256 of their ids in ascending order, comma-joined.

    A digest is read in order, so the ids of one node pass through one task, as a
    stream of numbers that is never held.
    """
    ends = (openings.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end"))
            .select("end.*", "conv_id"))
    return (ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(_digests, "depth long, hi long, lo long, ends_sha256 string"))
