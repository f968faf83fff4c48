"""Token counts of a unigram tokenizer without building the tokens.

Text is cut at blanks, each word led by the word mark. An Aho-Corasick automaton
finds every vocabulary piece in a word, and one pass over the word carries, per
position, the best score and the number of pieces reaching it. Pieces themselves
are never kept. Ties go to the piece that starts first, as in the tokenizer.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import merge
from math import inf

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import text_struct

WORD_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_REMEMBERED, _LONGEST_REMEMBERED = 600_000, 100

Pieces = tuple[tuple[str, float], ...]


def read_pieces(model_file: str) -> Pieces:
    """``(piece, score)`` of a SentencePiece model, without control, byte and unknown pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i)))


class TokenCounter:
    """Counts tokens; a character outside the vocabulary costs one token per UTF-8 byte."""

    def __init__(self, pieces: Pieces):
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self._automaton.add_word(piece, (len(piece) - 1, score, 1))
        self._automaton.make_automaton()
        self._unknown = min((score for _, score in pieces), default=0.0) - _UNKNOWN_PENALTY
        self._single = {piece for piece, _ in pieces if len(piece) == 1}
        self._known: dict[str, int] = {}

    def _matches(self, marked: str):
        """``(end, (length - 1, score, tokens))`` by end, the longest piece first."""
        matches = self._automaton.iter(marked) if len(self._automaton) else iter(())
        if self._single.issuperset(marked):
            return matches
        unknown = ((end, (0, self._unknown, len(char.encode("utf-8"))))
                   for end, char in enumerate(marked) if char not in self._single)
        return merge(matches, unknown, key=lambda match: (match[0], -match[1][0]))

    def _count_word(self, word: str) -> int:
        marked = WORD_MARK + word
        # Best score and its tokens for the text before each position.
        scores, counts = [0.0] + [-inf] * len(marked), [0] * (len(marked) + 1)
        for end, (back, score, tokens) in self._matches(marked):
            total = scores[end - back] + score
            if total > scores[end + 1]:
                scores[end + 1] = total
                counts[end + 1] = counts[end - back] + tokens
        if len(word) <= _LONGEST_REMEMBERED:
            if len(self._known) >= _REMEMBERED:
                self._known.clear()
            self._known[word] = counts[-1]
        return counts[-1]

    def count(self, text: str) -> int:
        if not text:
            return 0
        known = self._known
        words = text.replace(WORD_MARK, " ").split(" ")
        if len(words) > 1 and not words[0]:
            del words[0]  # a leading blank is itself the first word's mark
        return sum(known[word] if word in known else self._count_word(word) for word in words)


@lru_cache(maxsize=1)
def _counter(pieces: Pieces) -> TokenCounter:
    return TokenCounter(pieces)


def count_tokens(documents: DataFrame, pieces: Pieces, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: the id and ``n_tokens``; a null or empty text has none."""
    def prepare():
        counter = _counter(pieces)
        return lambda text: (counter.count(text),)

    count = text_struct(prepare, "n_tokens long")
    return documents.select(F.col(id_col), count(F.col(text_col)).alias("_r")).select(id_col, "_r.n_tokens")
