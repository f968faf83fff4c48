"""How far the sources of a language differ in their words.

A third of a corpus can be copies of the same texts. Equal texts of a language are
therefore collapsed first: each stays once, with the number of times every source
holds it, and is split into terms once. The document frequencies and counts of its
terms are added with these multiplicities.

Sources are compared pair by pair, but most terms are missing from most sources.
A missing term has the same smoothed share everywhere in a source, so a pair is
computed as if both held no term at all, then corrected by a histogram of the counts
of each source and, exactly, by the terms that both hold.

All arithmetic is on whole numbers; shares are in billionths, and differences are
measured as the squared difference over the share expected.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators import first_k_per_group
from marquee.session import work_path

#: Terms that a task may hold before it passes their counts on.
HELD_TERMS = 500_000

# Lower-cases A-Z; letters and all non-ASCII bytes form terms, the rest separates them.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

_TEXTS = "lang string, source string, text string, copies long"
_TERMS = "lang string, source string, term string, n_docs long, n long"


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal texts of one batch and source as one row, before they cross the network."""
    for batch in batches:
        merged = pa.Table.from_batches([batch]).group_by(["lang", "source", "text"]).aggregate([([], "count_all")])
        yield from merged.rename_columns(["lang", "source", "text", "copies"]).to_batches()


def _term_rows(counts: dict) -> pa.RecordBatch:
    rows = [(lang, source, term.decode(), n_docs[term], n)
            for (lang, source), (n_docs, found) in counts.items() for term, n in found.items()]
    names = ["lang", "source", "term", "n_docs", "n"]
    types = [pa.string()] * 3 + [pa.int64()] * 2
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, held = defaultdict(lambda: (Counter(), Counter())), 0
    for batch in batches:
        for lang, text, sources in zip(*(batch[c] for c in ("lang", "text", "sources"))):
            terms = Counter(text.as_py().encode("utf-8").translate(_FOLD).split())
            for holder in sources.as_py():
                n_docs, found = counts[lang.as_py(), holder["source"]]
                before = len(found)
                if holder["copies"] == 1:
                    n_docs.update(terms.keys())
                    found.update(terms)
                else:
                    for term, n in terms.items():
                        n_docs[term] += holder["copies"]
                        found[term] += n * holder["copies"]
                held += len(found) - before
                if held > HELD_TERMS:
                    yield _term_rows(counts)
                    counts.clear()
                    held = 0
    yield _term_rows(counts)


def term_counts(documents: DataFrame, text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source") -> DataFrame:
    """``(lang, source, term, n_docs, n)``: in how many documents of the source each term
    occurs, and how often. Null texts, languages and sources count as empty strings; terms
    are runs of letters and non-ASCII characters with A-Z lower-cased."""
    texts = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in
                               ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    # All rows of a text meet in one partition, so neither grouping moves it again.
    together = texts.mapInArrow(_merge_copies, _TEXTS).repartition("lang", "text")
    collapsed = (together.groupBy("lang", "text", "source").agg(F.sum("copies").alias("copies"))
                 .groupBy("lang", "text").agg(F.collect_list(F.struct("source", "copies")).alias("sources")))
    # The tasks have added up their own counts; one move brings all sources of a term together.
    return (collapsed.mapInArrow(_count_terms, _TERMS).repartition("lang", "term")
            .groupBy("lang", "source", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n")))


def _share(n: Column) -> Column:
    """Smoothed share of a count in billionths; in decimals where a long would overflow."""
    whole, one = F.col("total") + F.col("vocabulary"), n + 1
    wide = F.call_function("div", one.cast("decimal(20,0)") * F.lit(10 ** 9).cast("decimal(10,0)"),
                           whole.cast("decimal(20,0)"))
    return F.when(one < 9 * 10 ** 9, F.call_function("div", one * 10 ** 9, whole)).otherwise(wide) + 1


def _gap(p: Column | str, q: Column | str) -> Column:
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_gaps(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for every ordered pair of sources of a language."""
    first = groups.select("lang", "source", F.col("missing").alias("p0"), "vocabulary")
    second = groups.select("lang", F.col("source").alias("item"), F.col("missing").alias("q0"))
    other = F.col("source") != F.col("item")
    neither = (first.join(second, "lang").where(other)
               .select("lang", "source", "item",
                       F.when(F.col("vocabulary") > 0, F.col("vocabulary") * _gap("p0", "q0")).otherwise(0)
                       .alias("value")))
    # Terms that one side holds, as if the other did not: equal shares are one row.
    held = shares.groupBy("lang", "source", "p", F.col("missing").alias("p0")).agg(F.count(F.lit(1)).alias("terms"))
    one = held.join(second, "lang").where(other)
    one_side = (one.select("lang", "source", "item",
                           (F.col("terms") * (_gap("p", "q0") - _gap("p0", "q0"))).alias("value"))
                .unionByName(one.select("lang", F.col("item").alias("source"), F.col("source").alias("item"),
                                        (F.col("terms") * (_gap("q0", "p") - _gap("q0", "p0"))).alias("value"))))
    mine = shares.select("lang", "term", "source", "p", F.col("missing").alias("p0"))
    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"),
                           F.col("missing").alias("q0"))
    # Each two sources once, with the sums of both directions.
    both = (mine.join(theirs, ["lang", "term"]).where(F.col("source") < F.col("item"))
            .groupBy("lang", "source", "item")
            .agg(F.sum(_gap("p", "q") - _gap("p", "q0") - _gap("p0", "q") + _gap("p0", "q0")).alias("value"),
                 F.sum(_gap("q", "p") - _gap("q", "p0") - _gap("q0", "p") + _gap("q0", "p0")).alias("back")))
    both = both.select("lang", "source", "item", "value").unionByName(
        both.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value")))
    return (neither.unionByName(one_side).unionByName(both)
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit_sources(documents: DataFrame, min_docs: int = 3, top_terms: int = 200, text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    ``part`` is ``pair`` (``item`` is each other source of the language, ``value`` how far
    its word use differs) or ``term`` (``item`` is one of the ``top_terms`` terms most
    over-used against the whole language). Ranks run from 1, largest value first, then by
    item. Only terms in at least ``min_docs`` documents of the language count; repeated
    rows are documents of their own. A source whose texts have no such term is compared
    all the same; a language without any gives pairs of value 0. The terms that count are
    kept as a table below the shared work folder.
    """
    spark = documents.sparkSession
    counts = term_counts(documents, text_col, lang_col, source_col)
    path = work_path(spark, "source_audit", uuid.uuid4().hex)
    (counts.groupBy("lang", "term")
     .agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("lang_n"),
          F.collect_list(F.struct("source", "n")).alias("holders"))
     .where(F.col("n_docs") >= min_docs).select("lang", "term", "lang_n", "holders").write.parquet(path))
    kept = spark.read.parquet(path)
    used = kept.select("lang", "term", "lang_n", F.explode("holders").alias("h")).select("lang", "term", "lang_n", "h.*")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("vocabulary"), F.sum("lang_n").alias("total"))
    sources = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in
                                 ((lang_col, "lang"), (source_col, "source"))]).distinct()
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (sources.join(totals, ["lang", "source"], "left")
              .join(langs.select("lang", "vocabulary", F.col("total").alias("lang_total")), "lang", "left")
              .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
                      F.coalesce("vocabulary", F.lit(0)).alias("vocabulary"), "lang_total")
              .withColumn("missing", F.when(F.col("vocabulary") > 0, _share(F.lit(0)))).checkpoint())
    shares = (used.join(groups, ["lang", "source"])
              .select("lang", "source", "term", "lang_n", "lang_total", "vocabulary", "missing",
                      _share(F.col("n")).alias("p")))
    order = [F.desc("value"), F.asc("item")]
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))
    pairs = _pair_gaps(shares, groups).withColumn("rank", place).withColumn("part", F.lit("pair"))
    over = (shares.withColumn("total", F.col("lang_total")).withColumn("q", _share(F.col("lang_n"))).where("p > q")
            .select("lang", "source", F.col("term").alias("item"), _gap("p", "q").alias("value")))
    terms = (first_k_per_group(over, ["lang", "source"], order, top_terms).withColumn("part", F.lit("term")))
    columns = ["lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank")]
    return pairs.select(columns).unionByName(terms.select(columns))
