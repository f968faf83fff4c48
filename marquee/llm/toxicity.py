"""Toxicity scores that see through obfuscated spelling.

Disguised words ("1d10t", "stuuupid", "i d i o t") are treated as the output of a
noisy channel. Each character of a suspicious word opens a few readings: a digit
or sign may stand for a letter or for itself, a repeated letter for one or two, a
separator for nothing or for a gap between words, and so may a blank between single letters. A Viterbi search over this lattice
picks the reading that a character language model, counted over all documents, finds
likeliest. Words without repeated letters and plain numbers have a single reading and stay as they are.

The restored words are then scored by a decision list, learnt from labelled documents.
Its rules are whole words, beginnings that go on, and beginnings that several words of a
text share: inflected insults recur, while a harmless word with such a stem stands alone.
Each rule explains toxic documents that earlier rules missed, so words that merely share
a text with an insult earn no weight.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import text_struct

# Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SEPARATORS = ".-_*~"
SPELLING_BLANK = "\ue000"  # stands for a blank between single characters
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
LOOKALIKE_COST, REPEAT_COST, SEPARATOR_COST, UNCHANGED_COST = 1.0, 0.5, 0.2, 2.0
GAP_COST = 2.0  # of a blank between single characters that parts two words; most join letters

_CLASSES = 28  # 0: no letter, 1-26: a-z, 27: any other letter
_REPEATED = re.compile(r"(.)\1")
_SPACED = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")
_EDGES = ".,;:!?%&*\"'()[]{}<>"
# Signs between words that never stand for a letter, also those of scripts without blanks.
_GAPS = re.compile(r"""[\s"#%&(),/:;<=>?\[\\\]^`{}¡¿«»\u2012-\u2027\u2030-\u205e\u3000-\u303f\uff01-\uff0f\uff1a-\uff20]+""")
_PREFIXES = range(3, 11)
_REMEMBERED, _LONGEST_REMEMBERED = 300_000, 100
COVER = 3
# Two words must share a beginning, and one more for each so many words of the text.
WORDS_PER_SHARE = 400


@lru_cache(maxsize=1)
def _class_table() -> np.ndarray:
    table = np.fromiter((27 if chr(code).isalpha() else 0 for code in range(0x110000)), np.uint8)
    for code in range(26):
        table[ord("a") + code] = table[ord("A") + code] = code + 1
    return table


def _class_of(char: str) -> int:
    return int(_class_table()[ord(char)])


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_CLASSES ** 3, np.int64)
    for batch in batches:
        for text in batch["text"]:
            codes = np.frombuffer(f"  {text.as_py() or ''} ".encode("utf-32-le", "replace"), np.uint32)
            classes = _class_table()[codes].astype(np.uint16)
            cells = (classes[:-2] * _CLASSES + classes[1:-1]) * _CLASSES + classes[2:]
            counts += np.bincount(cells, minlength=len(counts))
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": pa.array(cells.astype(np.int32)), "n": pa.array(counts[cells])})


def character_model(documents: DataFrame, text_col: str = "text") -> np.ndarray:
    """Cost (negative log probability) of a character class after the two before it,
    counted over every document. A task sends one count per class triple."""
    counts = np.full(_CLASSES ** 3, 0.1)
    rows = (documents.select(F.col(text_col).alias("text"))
            .mapInArrow(_count_trigrams, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")))
    for row in rows.collect():
        counts[row.cell] += row.n
    counts = counts.reshape(_CLASSES, _CLASSES, _CLASSES)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


def _readings(char: str, run: int) -> list[tuple[str, float]]:
    """What a run of one character may stand for, with the channel's cost."""
    if char.isalpha():
        letters = [(char, 0.0)]
    elif char in LOOKALIKES:
        letters = [(letter, LOOKALIKE_COST) for letter in LOOKALIKES[char]]
    elif char == SPELLING_BLANK:
        return [("", SEPARATOR_COST), (" ", GAP_COST)]
    elif char in SEPARATORS:
        return [("", SEPARATOR_COST), (" ", 0.0)]
    else:
        return [("" if char in INVISIBLE else char * run, 0.0)]
    unchanged = [] if char.isalpha() else [(char * run if char.isdigit() else " ", UNCHANGED_COST)]
    if run == 1:
        return letters + unchanged
    if run == 2:
        return [reading for letter, cost in letters
                for reading in ((letter * 2, cost), (letter, cost + REPEAT_COST))] + unchanged
    return [(letter * n, cost + REPEAT_COST) for letter, cost in letters for n in (1, 2)] + unchanged


def restore(word: str, costs: list[list[list[float]]]) -> str:
    """The likeliest plain spelling of a lower-case word, with blanks where it holds
    several; ties go to the first reading. A word of digits and signs is a number."""
    if word.isalpha() and not _REPEATED.search(word):
        return word
    if any(map(str.isdigit, word)) and not any(map(str.isalpha, word)):
        return word
    # Per last two classes: the cost, and the readings so far as a chain, so that a
    # step costs the same in a word of any length.
    paths = {(0, 0): (0.0, None)}
    at = 0
    while at < len(word):
        run = 1
        while at + run < len(word) and word[at + run] == word[at]:
            run += 1
        reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for letters, channel in _readings(word[at], min(run, 3)):
            classes = [_class_of(letter) for letter in letters]
            for (older, last), (cost, chain) in paths.items():
                cost += channel
                for now in classes:
                    cost += costs[older][last][now]
                    older, last = last, now
                if (older, last) not in reached or cost < reached[older, last][0]:
                    reached[older, last] = cost, (chain, letters)
        paths, at = reached, at + run
    _, chain = min(((cost + costs[older][last][0], chain) for (older, last), (cost, chain) in paths.items()),
                   key=lambda path: path[0])
    parts = []
    while chain:
        chain, letters = chain
        parts.append(letters)
    return "".join(reversed(parts))


def _words(text: str) -> set[str]:
    """Distinct lower-case words, and stretches of single characters, with their blanks marked."""
    lowered = text.lower()
    words = lowered.split()
    found = {word.strip(_EDGES) for word in words}
    if list(map(len, words)).count(1) > 2:
        found.update(match[0].replace(" ", SPELLING_BLANK) for match in _SPACED.finditer(lowered))
    found.discard("")
    return found


class _Remembering(dict):
    """Results by word, worked out once; emptied when it has grown large. Very long
    words are worked out each time, which bounds the memory."""

    def __init__(self, work: Callable[[str], object]):
        self._work = work

    def __missing__(self, word: str):
        result = self._work(word)
        if len(word) <= _LONGEST_REMEMBERED:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[word] = result
        return result


def _features(token: str, costs) -> tuple[str, ...]:
    """Beginnings of the restored words that go on, and the whole words with ``$``."""
    if token.isalpha():
        words = [restore(token, costs)]
    else:
        words = [word for part in _GAPS.split(token) for word in restore(part.strip(_EDGES), costs).split()]
    return tuple(dict.fromkeys(feature for word in words for feature in
                               (*(word[:n] for n in _PREFIXES if n < len(word)), word + "$")))


def _text_features(text: str, features: _Remembering) -> set[str]:
    """The features of all words, and with ``+`` the beginnings that several words share."""
    words = _words(text)
    counts = Counter(chain.from_iterable(map(features.__getitem__, words)))
    needed = 2 + len(words) // WORDS_PER_SHARE
    return {*counts, *(f"{f}+" for f, n in counts.items() if n >= needed and f[-1] != "$")}


def _finder(names: set[str], costs) -> Callable[[str], set[str]]:
    """A function that finds which of the features ``names`` a text has."""
    wanted = names | {name[:-1] for name in names if name[-1] == "+"}
    features = _Remembering(lambda word: tuple(f for f in _features(word, costs) if f in wanted))
    return lambda text: names & _text_features(text, features)


@dataclass
class ToxicityModel:
    """``rules``: probability of a toxic document, by feature; ``base``: of a
    document that no rule fits."""
    costs: list[list[list[float]]]
    rules: dict[str, float]
    base: float

    def scorer(self) -> Callable[[str], float]:
        find = _finder(set(self.rules), self.costs)
        return lambda text: max(map(self.rules.__getitem__, find(text)), default=self.base)


def _count_features(costs) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches):
        features = _Remembering(lambda word: _features(word, costs))
        for batch in batches:
            counts = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[toxic.as_py()].update(_text_features(text.as_py(), features))
            names = list(counts[1])
            clean = [name for name in counts[0] if name not in counts[1]]
            yield pa.record_batch({"feature": pa.array(names + clean, pa.string()),
                                   "toxic": pa.array([counts[1][f] for f in names + clean], pa.int64()),
                                   "clean": pa.array([counts[0][f] for f in names + clean], pa.int64())})
    return count


def _decision_list(examples: list[tuple[int, list[str]]], min_toxic: int) -> tuple[dict[str, float], float]:
    """Rules in order of what they explain, and the rate of toxic documents without any.

    A document counts until ``COVER`` rules fit it, so that the list also learns
    insults that mostly appear beside others. Rules that only add to documents
    explained before need ``COVER`` squared times the evidence.
    """
    rate = sum(toxic for toxic, _ in examples) / max(1, len(examples))
    totals = (Counter(), Counter())
    for toxic, features in examples:
        totals[toxic].update(features)
    left = [[0, features] for toxic, features in examples if toxic]
    rules: dict[str, float] = {}
    stems: list[str] = []
    while True:
        fresh, gain = Counter(), Counter()
        for fitting, features in left:
            gain.update(features)
            if not fitting:
                fresh.update(features)
        worth = {f: (n - 4 * totals[0][f], len(f)) for f, n in gain.items()
                 if not any(f.startswith(stem) or stem.startswith(f.rstrip("$+")) for stem in stems)
                 and (fresh[f] - 4 * totals[0][f] >= min_toxic
                      or n - 4 * totals[0][f] >= COVER ** 2 * min_toxic)}
        if not worth:
            break
        # Of equally good beginnings the longest is the most specific one.
        best = min(worth, key=lambda f: (-worth[f][0], -worth[f][1], f))
        rules[best] = (totals[1][best] + rate) / (totals[1][best] + totals[0][best] + 1)
        stems.append(best.rstrip("$+"))
        for example in left:
            example[0] += best in example[1]
        left = [example for example in left if example[0] < COVER]
    fitted = set(rules)
    rest = [toxic for toxic, features in examples if fitted.isdisjoint(features)]
    return rules, (sum(rest) + rate) / (len(rest) + 1)


def learn_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", sample_rows: int = 10_000,
                   min_toxic: int = 4) -> ToxicityModel:
    """Fit the decision list on ``sample_rows`` labelled documents, chosen by a hash
    of the id; the language model counts all ``documents``. Null labels, ids and
    texts are not learnt from. Without labels every text gets the base score 0.
    """
    costs = character_model(documents, text_col).tolist()
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
              .where("id IS NOT NULL AND toxic IN (0, 1)")
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    examples = (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                .where("text IS NOT NULL").join(F.broadcast(chosen), "id")
                .select("text", "toxic").checkpoint())
    candidates = (examples.mapInArrow(_count_features(costs), "feature string, toxic long, clean long")
                  .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                  # No other feature can become a rule.
                  .where(F.col("toxic") - 4 * F.col("clean") >= min_toxic))
    names = {row.feature for row in candidates.collect()}

    def prepare():
        find = _finder(names, costs)
        return lambda text: (sorted(find(text)),)

    held = text_struct(prepare, "features array<string>")
    rows = examples.select("toxic", held("text").alias("_r")).select("toxic", "_r.features").collect()
    rules, base = _decision_list([(row.toxic, row.features) for row in rows], min_toxic)
    return ToxicityModel(costs, rules, base)


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: the id and ``score``, the probability of being toxic.
    Null and empty texts get the score of a text that no rule fits."""
    def prepare():
        score = model.scorer()
        return lambda text: (score(text),)

    score = text_struct(prepare, "score double")
    return documents.select(F.col(id_col), score(F.col(text_col)).alias("_r")).select(id_col, "_r.score")
