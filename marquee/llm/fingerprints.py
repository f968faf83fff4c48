"""Context-triggered piecewise hashing: fingerprints that survive local edits.

A rolling hash over the last ``WINDOW`` bytes decides where a chunk ends, so the
boundaries depend on nearby text only and come back after an insertion. Every
chunk gives one character; together they form the signature. The mean chunk
length, the block size, grows with the text so that signatures stay near
``SIGNATURE`` characters. Each fingerprint has signatures for its block size and
for twice that, and two fingerprints compare by edit distance at a block size
that both have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import text_struct

WINDOW = 7
SIGNATURE = 48
SMALLEST_BLOCK = 3
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_ROLL = np.uint32(0x9E3779B1)
_CHUNK = np.uint32(0x01000193)


def _rolling(data: np.ndarray) -> np.ndarray:
    """For each byte, a mixed hash of it and the ``WINDOW - 1`` bytes before."""
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint32), data])
    rolled = np.zeros(len(data), np.uint32)
    for back in range(WINDOW):
        rolled *= _CHUNK
        rolled += padded[back:back + len(data)]
    rolled *= _ROLL
    return rolled ^ (rolled >> np.uint32(15))


def _signature(rolled: np.ndarray, block: int) -> str:
    """One character per chunk; a chunk ends where the rolling hash is 0 modulo ``block``.
    Of more than three equal characters in a row three stay, or a text that repeats
    itself could have a signature as long as the text."""
    ends = np.flatnonzero(rolled % np.uint32(block) == 0) + 1
    starts = np.concatenate([[0], ends[ends < len(rolled)]])
    chunks = np.add.reduceat(rolled, starts, dtype=np.uint32) * _ROLL
    letters = _ALPHABET[chunks >> np.uint32(26)]
    same = letters[1:] == letters[:-1]
    fourth = np.concatenate([np.zeros(3, bool), same[2:] & same[1:-1] & same[:-2]])[:len(letters)]
    return letters[~fourth].tobytes().decode("ascii")


def piecewise_hash(text: str) -> str:
    """``block:signature:signature at twice the block``; ``0::`` for an empty text."""
    data = np.frombuffer(text.encode("utf-8"), np.uint8).astype(np.uint32)
    if not len(data):
        return "0::"
    rolled, block = _rolling(data), SMALLEST_BLOCK
    while block * SIGNATURE < len(data):
        block *= 2
    return f"{block}:{_signature(rolled, block)}:{_signature(rolled, 2 * block)}"


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints down to 0, by edit distance over the longer signature.

    Fingerprints whose block sizes differ by more than a factor of two have
    nothing to compare and score 0.
    """
    def part(value: Column, i: int) -> Column:
        return F.split_part(value, F.lit(":"), F.lit(i))

    def near(x: Column, y: Column) -> Column:
        return 1 - F.levenshtein(x, y) / F.greatest(F.length(x), F.length(y), F.lit(1))

    block_a, block_b = part(a, 1).cast("long"), part(b, 1).cast("long")
    return (F.when(a == b, 1.0)
            .when(block_a == block_b, F.greatest(near(part(a, 2), part(b, 2)),
                                                 near(part(a, 3), part(b, 3))))
            .when(block_a == 2 * block_b, near(part(a, 2), part(b, 3)))
            .when(block_b == 2 * block_a, near(part(a, 3), part(b, 2)))
            .otherwise(0.0))


def describe(text: str) -> tuple[int, str, str]:
    """Length in code points, SHA-256 and fingerprint of one text."""
    return len(text), hashlib.sha256(text.encode("utf-8")).hexdigest(), piecewise_hash(text)


def fingerprint(text: Column | str) -> Column:
    """A struct of ``n_chars``, ``sha256`` and ``fingerprint``; a null text counts as empty."""
    return text_struct(lambda: describe, "n_chars long, sha256 string, fingerprint string")(text)


def fingerprint_documents(documents: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: the id and the fields of ``fingerprint``."""
    return documents.select(F.col(id_col), fingerprint(text_col).alias("_r")).select(id_col, "_r.*")


_IN_ORDER = pa.schema([("id", pa.int64()), ("n_chars", pa.int64()), ("fingerprint", pa.string()),
                       ("edited_sha256", pa.string()), ("edited_fingerprint", pa.string()),
                       ("next_fingerprint", pa.string())])


def _walk(edit: Callable[[str, str], str]):
    """Rows of a range, each with the one after it; closing rows only follow others."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            rows = []
            for place, closing, doc_id, text in zip(*(batch[c] for c in ("range", "closing", "id", "text"))):
                text = text.as_py()
                now = (place.as_py(), closing.as_py(), doc_id.as_py(), text, describe(text))
                if before and before[0] == now[0] and not before[1]:
                    _, sha256, edited = describe(edit(before[3], text))
                    n_chars, _, own = before[4]
                    rows.append((before[2], n_chars, own, sha256, edited, now[4][2]))
                before = now
            yield pa.RecordBatch.from_pylist([dict(zip(_IN_ORDER.names, row)) for row in rows], _IN_ORDER)
    return walk


def fingerprint_sequence(documents: DataFrame, edit: Callable[[str, str], str], id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Fingerprints along the documents in descending order of their whole-number ids.

    One row per row of ``documents``: the id, ``n_chars`` and ``fingerprint`` of its text,
    ``next_fingerprint`` of the document after it, and ``edited_sha256`` and
    ``edited_fingerprint`` of ``edit(text, next text)``. The first document follows the
    last. Rows without an id come last, rows with equal ids in the order of a hash of their
    texts, and null texts count as empty.

    Ranges of ids are dealt to tasks. Each range is closed by the first row of the range
    after it, so texts cross the network once and leave the task as fingerprints only.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = (documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .withColumn("at", F.coalesce(F.col("id").cast("double"), F.lit(float("-inf")))))
    bounds = docs.where("id IS NOT NULL").approxQuantile("at", [i / parts for i in range(1, parts)], 0.1 / parts) \
        if parts > 1 else []
    splits = [float("-inf"), *sorted(set(bounds) or {0.0}), float("inf")]
    ranged = (Bucketizer(splits=splits, inputCol="at", outputCol="range").transform(docs)
              .withColumn("order", F.struct(F.col("id").isNotNull().alias("known"), "id",
                                            F.xxhash64("text").alias("hash"))))
    # One row per range: the number of partitions bounds this table.
    by_range = Window.orderBy("range")
    firsts = ranged.groupBy("range").agg(F.max("order").alias("order"))
    closes = firsts.select("order", F.coalesce(F.lead("range").over(by_range), F.min("range").over(Window.partitionBy()))
                           .alias("closes"))
    places = F.array_compact(F.array(
        F.struct("range", F.lit(False).alias("closing")),
        F.when(F.col("closes").isNotNull(), F.struct(F.col("closes").alias("range"), F.lit(True).alias("closing")))))
    same = F.col("order").eqNullSafe(F.col("first"))
    return (ranged.join(F.broadcast(closes.withColumnRenamed("order", "first")), same, "left")
            .select(F.explode(places).alias("p"), "id", "text", "order").select("p.*", "id", "text", "order")
            .repartition(parts, "range").sortWithinPartitions("range", "closing", F.desc("order"))
            .select("range", "closing", "id", "text").mapInArrow(_walk(edit), (
                "id long, n_chars long, fingerprint string, edited_sha256 string, edited_fingerprint string, "
                "next_fingerprint string"))
            .withColumnRenamed("id", id_col))
