"""Benchmark decontamination with one automaton over all test items.

Items and documents are reduced to lower-case words, and each distinct item word gets
a number. Every run of ``window`` consecutive item words is a pattern of one Aho-Corasick
automaton over these numbers, which reads each document once. Overlapping windows count
each word once, and hits are mapped back to places in the original text.

The automaton must fit in a worker: it takes about 170 bytes for each character of the
items. Items are therefore dealt into blocks of at most ``block_chars`` characters; each block scans all documents, and the hits of
a document are merged afterwards. A usual benchmark is a single block.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import text_struct, unused_name

# Lower-cases A-Z; letters, digits and all non-ASCII bytes form words, the rest separates them.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_RESULT = "n_words long, hits array<struct<start: int, stop: int>>, items array<string>"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(_FOLD).split()


def _symbols(number: int) -> str:
    """A word number as two characters of separate ranges. A node of the automaton looks
    through its branches one by one, so one character per word would leave it too many."""
    return chr(0x200 + number // 256) + chr(0x100 + number % 256)


_OTHER_WORD = "  "


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, str], ...], window: int):
    """The symbols of each item word, and the automaton over them. A pattern has its
    length in words and the numbers of the items holding it."""
    symbols: dict[bytes, str] = {}
    holders: dict[str, set[int]] = {}
    for item, (_, text) in enumerate(items):
        words = [symbols.setdefault(word, _symbols(len(symbols))) for word in words_of(text)]
        for first in range(max(1, len(words) - window + 1) if words else 0):
            holders.setdefault("".join(words[first:first + window]), set()).add(item)
    automaton = ahocorasick.Automaton()
    for pattern, found_in in holders.items():
        automaton.add_word(pattern, (len(pattern) // 2, tuple(found_in)))
    automaton.make_automaton()
    return symbols, automaton


def _scanner(items: tuple[tuple[str, str], ...], window: int):
    symbols, automaton = _automaton(items, window)

    def scan(text: str) -> tuple:
        words = words_of(text)
        if not words or not len(automaton):
            return len(words), [], []
        hit, found = set(), set()
        for end, (length, holding) in automaton.iter("".join([symbols.get(word, _OTHER_WORD) for word in words])):
            past = end // 2 + 1
            hit.update(range(past - length, past))
            found.update(holding)
        places = [match.span() for match in _WORD.finditer(text)] if hit else []
        hits = [dict(zip(("start", "stop"), places[word])) for word in sorted(hit)]
        return len(words), hits, sorted(items[n][0] for n in found)

    return scan


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_chars: int):
    """Items as ``(id, text)``, in lists of bounded length, one list at a time."""
    rows = (benchmark.where(F.col(text_col).isNotNull())
            .select(F.col(item_col).cast("string").alias("i"), F.col(text_col).alias("t"))
            .distinct().toLocalIterator())
    block, chars = [], 0
    for row in rows:
        if block and chars + len(row.t) > block_chars:
            yield tuple(sorted(block))
            block, chars = [], 0
        block.append((row.i or "", row.t))
        chars += len(row.t)
    yield tuple(sorted(block))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
               block_chars: int = 1_000_000) -> DataFrame:
    """The documents, all columns kept, in which no benchmark window occurs."""
    kept, leaks = documents, unused_name(documents, "_leaks")
    for block in _blocks(benchmark, item_col, item_text_col, block_chars):
        scan = text_struct(lambda block=block: _scanner(block, window), _RESULT)
        kept = (kept.withColumn(leaks, scan(F.col(text_col)))
                .where(F.size(F.col(leaks)["hits"]) == 0).drop(leaks))
    return kept


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
               window: int = 10, block_chars: int = 1_000_000) -> DataFrame:
    """One row per document: the id, ``n_words``, ``n_hit`` (words inside a
    benchmark window), ``n_items``, ``items_sha256``, ``contaminated`` and ``hits``, the
    places of the hit words in the original text (code points, end exclusive).

    An item shorter than ``window`` words is a single window; an item or text
    without words matches nothing. Repeated items count once per item id.
    """
    texts = documents.select(F.col(id_col), F.col(text_col).alias("_text"))
    scans = []
    for block in _blocks(benchmark, item_col, item_text_col, block_chars):
        scan = text_struct(lambda block=block: _scanner(block, window), _RESULT)
        scans.append(scan)
    if len(scans) == 1:
        found = texts.select(id_col, scans[0](F.col("_text")).alias("_r")).select(id_col, "_r.*")
    else:
        keyed = texts.withColumn("_row", F.xxhash64(F.col(id_col), F.col("_text")))
        parts = [keyed.select(id_col, "_row", scan(F.col("_text")).alias("_r")) for scan in scans]
        every = parts[0]
        for part in parts[1:]:
            every = every.unionByName(part)
        found = (every.groupBy(id_col, "_row")
                 .agg(F.max("_r.n_words").alias("n_words"),
                      F.flatten(F.collect_list("_r.hits")).alias("hits"),
                      F.flatten(F.collect_list("_r.items")).alias("items"),
                      (F.count(F.lit(1)) / len(scans)).cast("int").alias("_copies"))
                 .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))))
    items = F.array_sort(F.array_distinct("items"))
    hits = F.array_sort(F.array_distinct("hits"))
    n_hit = F.size(hits).cast("long")
    return found.select(id_col, "n_words", n_hit.alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"), hits.alias("hits"))
