"""Secret scan with multipart credential linking.

Three kinds of span are secrets on their own: a value assigned to a telling
name, a cloud access key id and a long hexadecimal run. Weak parts (a login or
client id, a random-looking token, a service address) are common in harmless
text. They are reported only when the part that completes the credential lies
in the same scope, a block of text between blank lines. In a block of settings,
lines of names and values, the whole block belongs together; in other text parts
must lie within ``REACH`` characters. The match is an interval join: every part
spans its own characters and that reach on both sides, and two parts link where
these spans meet.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import text_struct

KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
BASE_KINDS = KINDS[:3]
REACH = 200

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_OWNERS = ("client", "account", "access", "user", "login")
_IDENTIFIER = re.compile(r"""(?:client|account|access|user|login)(?:[_-]?(?:key[_-]?)?(?:id|name))?"""
                         r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{4,}""", re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
# Schemes are short; without a limit, a long unbroken text would be searched from every letter.
_ENDPOINT = re.compile(r"""[A-Za-z][A-Za-z0-9+.-]{0,30}://[^\s"'<>]+""")
_SETTING = re.compile(r"""[\x20\t]*(?:[#;/\[].*|["']?[\w.-]+["']?[\x20\t]*[:=].*)?""")
_BLANK_LINE = re.compile(r"\n[\x20\t\r]*\n")

Span = tuple[int, int, int]


def _random_looking(token: str) -> bool:
    return (any(c.isdigit() for c in token) and any(c.islower() for c in token)
            and any(c.isupper() for c in token) and len(set(token)) >= 12)


def _spans(pattern: re.Pattern, kind: str, text: str) -> list[Span]:
    return [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text)]


def _is_settings(block: str) -> bool:
    """Whether all of at least three lines name a value, or are headings or comments."""
    lines = block.strip().splitlines()
    return len(lines) >= 3 and all(map(_SETTING.fullmatch, lines))


class _Scopes:
    """The blocks between blank lines, and how far each place in them reaches."""

    def __init__(self, text: str):
        self._text = text
        self._starts = [0, *(m.end() for m in _BLANK_LINE.finditer(text))]
        self._settings: dict[int, bool] = {}

    def reach(self, part: Span) -> tuple[int, int]:
        scope = bisect_right(self._starts, part[0])
        first = self._starts[scope - 1]
        last = self._starts[scope] if scope < len(self._starts) else len(self._text)
        if scope not in self._settings:
            self._settings[scope] = last - first > REACH and _is_settings(self._text[first:last])
        if self._settings[scope]:
            return first, last
        return max(part[0] - REACH, first), min(part[2] + REACH, last)


def _linked(parts: list[Span], partners: list[Span], scopes: _Scopes) -> list[Span]:
    """The ``parts`` that have one of ``partners`` within reach in their scope."""
    partners = sorted(partners)
    starts = [p[0] for p in partners]
    furthest = list(accumulate((p[2] for p in partners), max))
    kept = []
    for part in parts:
        low, high = scopes.reach(part)
        before = bisect_right(starts, high)
        if before and furthest[before - 1] > low:
            kept.append(part)
    return kept


def find_secrets(text: str) -> list[Span]:
    """``(start, kind number, end)`` of every reported span, in that order."""
    lowered = text.lower()
    strong = []
    if any(name in lowered for name in _NAMES):
        strong += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    access = _spans(_ACCESS, "access", text) if "AKIA" in text else []
    strong += _spans(_HEX, "hex", text)
    identifiers = (_spans(_IDENTIFIER, "identifier", text)
                   if any(owner in lowered for owner in _OWNERS) else [])
    found = strong + access
    if not identifiers and not access and "://" not in text:
        return sorted(found)

    scopes = _Scopes(text)
    taken = sorted((s[0], s[2]) for s in found)
    tokens = []
    endpoints = _spans(_ENDPOINT, "endpoint", text) if "://" in text else []
    if identifiers or access or endpoints:
        ends = list(accumulate((end for _, end in taken), max))
        begins = [start for start, _ in taken]
        for span in _spans(_TOKEN, "secret", text):
            before = bisect_right(begins, span[2] - 1)
            overlaps = before and ends[before - 1] > span[0]
            if not overlaps and _random_looking(text[span[0]:span[2]]):
                tokens.append(span)
    # A random part of an address, as many links have, is no key to this or another address.
    firsts = [start for start, _, _ in endpoints]
    apart = [t for t in tokens if not (before := bisect_right(firsts, t[0])) or endpoints[before - 1][2] <= t[0]]
    tokens = sorted({*_linked(tokens, access + identifiers, scopes), *_linked(apart, endpoints, scopes)})
    found += tokens
    found += _linked(identifiers, strong + tokens, scopes)
    found += _linked(endpoints, strong + tokens, scopes)
    return sorted(found)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _report(text: str) -> tuple:
    spans = find_secrets(text)
    base = [s for s in spans if s[1] < len(BASE_KINDS)]
    counts = [sum(s[1] == kind for s in base) for kind in range(len(BASE_KINDS))]
    return (*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans))


def scan_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256`` (digest of the stand-alone spans) and ``spans``.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive. A text
    that is null, empty or clean has zero counts and an empty list.
    """
    report = text_struct(lambda: _report, "n_assign long, n_access long, n_hex long, "
                                          "base_sha256 string, spans string")
    return documents.select(F.col(id_col), report(F.col(text_col)).alias("_r")).select(id_col, "_r.*")


def _redacted(text: str, mark: str) -> str:
    parts, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(documents: DataFrame, text_col: str = "text", mark: str = "<redacted>") -> DataFrame:
    """The documents, all columns kept, with ``mark`` in place of every reported
    span. Spans that overlap become one mark; null texts stay null."""
    redact = text_struct(lambda: lambda text: (_redacted(text, mark),), "text string")
    clean = F.when(F.col(text_col).isNotNull(), redact(F.col(text_col))["text"])
    return documents.withColumn(text_col, clean)
