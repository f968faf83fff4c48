"""Language identification with a bit-sliced Bloom filter of character trigrams.

Every position of the filter holds one bit per language. Looking a trigram up
at its positions and combining the bits with AND returns all languages that
contain it at once. A text's lookups are counted per language, the count that
a filter's fill lets through by chance is taken out, and the language holding
the largest share of the trigrams wins.

A trigram belongs to a language when it is common there: its rate reaches
``MIN_RATE``, and also ``MIN_RATIO`` of its highest rate in any language, so
that quotations and loan words do not make all filters alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import text_struct, unused_name

UNKNOWN = "und"
MIN_RATE = 1e-5
MIN_RATIO = 0.2
FILTER_BITS = 20
_FACTORS = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_BLANK = 32
_MASK_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Code point to its lower-case letter, or to a blank where it is no letter."""
    table = np.full(0x110000, _BLANK, np.uint64)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def trigrams(text: str) -> np.ndarray:
    """All trigrams around a letter, each packed into one integer."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    codes = _letters()[codes]
    packed = codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
    return packed[codes[1:-1] != _BLANK]


@dataclass(frozen=True)
class LanguageFilters:
    """``slices[s][p]`` has the bits of languages 8s to 8s+7 at position p."""
    languages: tuple[str, ...]
    slices: np.ndarray
    chance: np.ndarray

    def positions(self, grams: np.ndarray) -> list[np.ndarray]:
        return [(grams * factor) >> np.uint64(64 - FILTER_BITS) for factor in _FACTORS]

    def identify(self, text: str) -> tuple[str, float]:
        grams = trigrams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        first, second, third = self.positions(grams)
        counts = []
        for part in self.slices:
            masks = part[first] & part[second] & part[third]
            counts.append(np.bincount(masks, minlength=256) @ _MASK_BITS)
        held = np.concatenate(counts)[:len(self.languages)] / len(grams)
        share = np.clip((held - self.chance) / (1 - self.chance), 0, 1)
        best = int(np.argmax(share))
        return self.languages[best], float(share[best])


def build_filters(members: dict[str, np.ndarray]) -> LanguageFilters:
    """The filter for ``members``, the packed trigrams of each language."""
    languages = tuple(sorted(members))
    slices = np.zeros((-(-len(languages) // 8), 1 << FILTER_BITS), np.uint8)
    filters = LanguageFilters(languages, slices, np.zeros(len(languages)))
    for number, language in enumerate(languages):
        for positions in filters.positions(members[language].astype(np.uint64)):
            slices[number // 8][positions] |= np.uint8(1 << number % 8)
        filled = np.count_nonzero(slices[number // 8] & np.uint8(1 << number % 8))
        filters.chance[number] = (filled / (1 << FILTER_BITS)) ** len(_FACTORS)
    return filters


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language: dict[str, list[np.ndarray]] = {}
        for language, text in zip(batch["lang"], batch["text"]):
            by_language.setdefault(language.as_py(), []).append(trigrams(text.as_py()))
        for language, parts in by_language.items():
            grams, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.record_batch({"lang": pa.array([language] * len(grams), pa.string()),
                                   "gram": pa.array(grams.astype(np.int64)),
                                   "n": pa.array(counts.astype(np.int64))})


def learn_filters(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", docs_per_language: int = 2000) -> LanguageFilters:
    """Fit the filters on about ``docs_per_language`` documents of each language.

    Rows with a null text or language are not used. The sample is drawn by a hash
    of the id, so it is the same on every run. At most ``1 / MIN_RATE`` trigrams
    can reach the required rate in a language, which bounds what is collected.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return build_filters({})
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, docs_per_language / n))))
    drawn = F.pmod(F.xxhash64(F.col("id"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    counts = (rows.where(drawn < share[F.col("lang")]).select("lang", "text")
              .mapInArrow(_count_trigrams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    common = (counts.withColumn("rate", rate).where(F.col("rate") >= MIN_RATE)
              .withColumn("top", F.max("rate").over(Window.partitionBy("gram")))
              .where(F.col("rate") >= MIN_RATIO * F.col("top")).select("lang", "gram"))
    members = common.toPandas().groupby("lang")["gram"]
    return build_filters({language: grams.to_numpy() for language, grams in members})


def identify_languages(documents: DataFrame, filters: LanguageFilters, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``lang_pred`` and ``score``, the share of the
    text's trigrams that the language contains. A text that is null or has no
    letter is ``und`` with score 0; ties go to the first language by name."""
    identify = text_struct(lambda: filters.identify, "lang_pred string, score double")
    return (documents.select(F.col(id_col), identify(F.col(text_col)).alias("_r"))
            .select(id_col, "_r.*"))


def keep_identified(documents: DataFrame, filters: LanguageFilters, min_score: float,
                    text_col: str = "text") -> DataFrame:
    """The documents, all columns kept, whose language is known with ``min_score``."""
    identify = text_struct(lambda: filters.identify, "lang_pred string, score double")
    result = unused_name(documents, "_identified")
    return (documents.withColumn(result, identify(F.col(text_col)))
            .where((F.col(result)["lang_pred"] != UNKNOWN) & (F.col(result)["score"] >= min_score))
            .drop(result))
