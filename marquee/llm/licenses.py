"""Licence scan: notices matched to templates, then inherited down the directory tree.

Each template is compared with stretches of its own length, laid over the text so that
one of its cue words falls where the template has it, by the cosine of sparse TF-IDF
vectors. Words before and after a notice therefore do not count, nor do line breaks.
Version numbers and the names of licences must be there as such: others are other
licences. Weights come from the share of all files that have a term. A file without a notice of its own takes
the licence of the nearest directory above it that has a licence file.

The cues of a template are heavy terms, enough of them that the others weigh too little
to reach the threshold on their own, so texts without cues are skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import text_struct


def _gnu(kind: str, version: str) -> tuple[str, ...]:
    named = f"GNU {kind}General Public License"
    return (
        f"This work is licensed under the {named}, version {version}.",
        f"{named}, version {version}",
        f"{named} v{version}",
        f"you can redistribute it and/or modify it under the terms of the {named} version {version} as "
        "published by the Free Software Foundation",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        f"the {named} as published by the Free Software Foundation, either version "
        f"{version} of the License, or (at your option) any later version.",
    )


def _creative_commons() -> dict[str, tuple[str, ...]]:
    parts = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
    older = {"NonCommercial": "Non-Commercial", "NoDerivatives": "No Derivative Works", "ShareAlike": "Share Alike"}
    notices = {}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(parts[part] for part in kind.split("-"))
        spellings = {name, name.replace("NoDerivatives", "NoDerivs")}
        for new, old in older.items():
            spellings |= {spelling.replace(new, old) for spelling in spellings}
        for version, area in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"),
                              ("4.0", "International")):
            notices[f"CC-{kind}-{version}"] = (
                f"Licensed under CC {kind} {version}.", f"CC {kind} {version}",
                *(notice.format(f"Creative Commons {spelling} {version} {area}") for spelling in sorted(spellings)
                  for notice in ("licensed under a {} License.", "{} Public License")))
    return notices


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met")
# Notices as commonly written in source headers and at the top of licence texts.
_NOTICES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _gnu("Affero ", "3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    "BSD-2-Clause": (_BSD, "Licensed under the BSD 2-Clause License.", "BSD 2-Clause License",
                     "Simplified BSD License"),
    "BSD-3-Clause": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission",
        "Licensed under the BSD 3-Clause License.", "BSD 3-Clause License", "New BSD License",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0.", "CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work",
    ),
    **_creative_commons(),
    "GPL-1.0-or-later": ("licensed under the GNU General Public License",),
    "GPL-2.0": _gnu("", "2"),
    "GPL-3.0": _gnu("", "3"),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission "
        "notice appear in all copies.",
    ),
    "LGPL-2.0": _gnu("Library ", "2"),
    "LGPL-2.0-or-later": ("licensed under the GNU Lesser General Public License",),
    "LGPL-2.1": _gnu("Lesser ", "2.1"),
    "LGPL-3.0": _gnu("Lesser ", "3"),
    "MIT": (
        "Released under the MIT License.", "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files (the \"Software\"), to deal in the Software without "
        "restriction",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}
#: Notices by SPDX identifier, the line that names the identifier included.
TEMPLATES = {name: (*texts, f"SPDX-License-Identifier: {name}") for name, texts in _NOTICES.items()}
# Words that tell licences with like notices apart.
_NAMES = {"affero", "apache", "bsd", "cc", "cc0", "commons", "gnu", "isc", "lesser", "library", "mit", "mozilla"}
# Notices that are also the beginning of a more exact one, which then decides.
MORE_EXACT = {"BSD-2-Clause": ("BSD-3-Clause",), "GPL-1.0-or-later": ("GPL-2.0", "GPL-3.0"),
              "LGPL-2.0-or-later": ("LGPL-2.0", "LGPL-2.1", "LGPL-3.0")}
LICENSE_FILES = r"(?i)^(licen[cs]e|copying|notice|unlicense)([.-].*)?$"
THRESHOLD = 0.7

# Terms in fewer files weigh no more, so that weights do not grow with the number of files.
RAREST_SHARE = 1e-4

_TERM = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_VERSION = re.compile(r"v?([0-9]+(?:\.[0-9]+)*?)(?:\.0)*")


def terms_of(text: str) -> list[str]:
    """Lower-case words; version numbers without ``v`` and closing zeros."""
    return [version[1] if (term[-1].isdigit() and (version := _VERSION.fullmatch(term))) else term
            for term in _TERM.findall(text.lower())]


@dataclass(frozen=True)
class _Template:
    name: str
    length: int
    weights: dict[str, float]  # TF-IDF vector of length one
    required: frozenset[str]


def _cues(template: _Template, threshold: float, known: set[str]) -> set[str]:
    """Terms that leave the others below ``threshold`` together: those ``known`` from
    other templates, then the heaviest."""
    if "spdx" in template.required:
        return {"spdx"}
    rest, cues = 1.0, set()
    for term, weight in sorted(template.weights.items(), key=lambda t: (t[0] not in known, -t[1], t[0])):
        if rest < threshold ** 2 - 1e-9:
            break
        if not term[0].isdigit():
            cues.add(term)
            rest -= weight * weight
    return cues


class LicenseMatcher:
    def __init__(self, templates: Mapping[str, tuple[str, ...]], idf: Mapping[str, float],
                 threshold: float = THRESHOLD):
        self._idf, self._threshold = idf, threshold
        # A foreign word within a notice weighs as much as a usual word of the templates.
        self._other = sum(idf.values()) / max(1, len(idf))
        self._places: dict[str, list[tuple[_Template, int]]] = {}
        known: set[str] = set()
        for name, texts in sorted(templates.items()):
            for terms in map(terms_of, texts):
                weights = {term: n * idf[term] for term, n in Counter(terms).items()}
                norm = sqrt(sum(w * w for w in weights.values()))
                template = _Template(name, len(terms), {t: w / norm for t, w in weights.items()},
                                     frozenset(t for t in terms
                                               if t[0].isdigit() or t in _NAMES or "spdx" in terms))
                cues = _cues(template, threshold, known)
                known |= cues
                for at, term in enumerate(terms):
                    if term in cues:
                        self._places.setdefault(term, []).append((template, at))
        self._cue = re.compile("|".join(rf"{re.escape(cue)}(?![^\W_])" for cue in sorted(known)) or "(?!)")

    def _cosine(self, template: _Template, stretch: list[str]) -> float:
        if not template.required.issubset(stretch):
            return 0.0
        dot = norm = 0.0
        for term, n in Counter(stretch).items():
            weight = n * self._idf.get(term, self._other)
            norm += weight * weight
            dot += weight * template.weights.get(term, 0.0)
        return dot / sqrt(norm)

    def match(self, text: str) -> tuple[str | None, float]:
        """The licence with the highest cosine, and that cosine; of equal ones the longest
        template decides, then the first name. One of ``MORE_EXACT`` goes before its beginning."""
        lowered = text.lower()
        if not self._cue.search(lowered):
            return None, 0.0
        terms, found, seen = terms_of(lowered), {}, set()
        for at, term in enumerate(terms):
            for template, offset in self._places.get(term, ()):
                start = max(0, at - offset)
                stretch = tuple(terms[start:start + template.length])
                if (id(template), stretch) in seen:
                    continue
                seen.add((id(template), stretch))
                cosine = round(min(1.0, self._cosine(template, stretch)), 9)
                if cosine >= self._threshold:
                    found[template.name] = max(found.get(template.name, (0.0, 0)), (cosine, template.length))
        exact = {name: rank for name, rank in found.items() if found.keys().isdisjoint(MORE_EXACT.get(name, ()))}
        if not exact:
            return None, 0.0
        best = min(exact, key=lambda name: (-exact[name][0], -exact[name][1], name))
        return best, exact[best][0]


def _count_terms(vocabulary: frozenset[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, found = 0, Counter()
        for batch in batches:
            for text in batch["text"]:
                texts += 1
                lowered = (text.as_py() or "").lower()
                words = {word.strip(".,;:!?\"'()") for word in lowered.split()}
                found.update(vocabulary & words)
        found[""] = texts
        yield pa.record_batch({"term": pa.array(list(found), pa.string()),
                               "n": pa.array(list(found.values()), pa.int64())})
    return count


def matcher_from_counts(counts: Mapping[str, int], total: int,
                        templates: Mapping[str, tuple[str, ...]] = TEMPLATES) -> LicenseMatcher:
    """A matcher for ``total`` files, of which ``counts`` have each term."""
    vocabulary = {t for texts in templates.values() for text in texts for t in terms_of(text)}
    return LicenseMatcher(templates, {term: 1 - log(max(counts.get(term, 0) / max(1, total), RAREST_SHARE))
                                      for term in vocabulary})


def learn_matcher(files: DataFrame, text_col: str = "text",
                  templates: Mapping[str, tuple[str, ...]] = TEMPLATES) -> LicenseMatcher:
    """A matcher whose term weights come from document frequencies over all ``files``."""
    vocabulary = frozenset(t for texts in templates.values() for text in texts for t in terms_of(text))
    counts = {row.term: row.n for row in
              files.select(F.col(text_col).alias("text"))
              .mapInArrow(_count_terms(vocabulary), "term string, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return matcher_from_counts(counts, counts.get("", 0), templates)


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row per file: the path, ``license``, ``score`` and ``inherited_from``.

    ``inherited_from`` is the directory whose licence file decided (``""`` for the
    top), null where the file has its own notice. Files without either have a null
    licence and score 0. If a directory has several licence files, the best score
    decides, then the name. A null path inherits nothing.
    """
    matcher = learn_matcher(files, text_col)
    match = text_struct(lambda: matcher.match, "license string, score double")
    folder = F.regexp_replace(F.col(path_col), "/?[^/]*$", "")
    own = (files.select(F.col(path_col), folder.alias("_dir"), match(F.col(text_col)).alias("_r"))
           .select(path_col, "_dir", "_r.*").checkpoint())
    named = own.where(F.regexp_extract(F.col(path_col), "[^/]*$", 0).rlike(LICENSE_FILES)
                      & F.col("license").isNotNull())
    grants = (named.groupBy("_dir").agg(F.min(F.struct((-F.col("score")).alias("loss"), "license")).alias("_g"))
              .select(F.col("_dir").alias("_above"), F.col("_g.license").alias("_license"),
                      (-F.col("_g.loss")).alias("_score")))
    # Each directory looks at itself and all above it; the longest path is the nearest.
    steps = F.split("_dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)),
                        lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (own.where("license IS NULL").select("_dir").distinct()
               .select("_dir", F.explode(F.array_distinct(above)).alias("_above"))
               .join(grants, "_above")
               .groupBy("_dir").agg(F.max(F.struct(F.length("_above"), "_above", "_license", "_score"))
                                    .alias("_n"))
               .select("_dir", "_n.*"))
    mine = F.col("license").isNotNull()
    return (own.join(nearest, "_dir", "left")
            .select(path_col, F.coalesce("license", "_license").alias("license"),
                    F.when(mine, F.col("score")).otherwise(F.coalesce("_score", F.lit(0.0))).alias("score"),
                    F.when(~mine, F.col("_above")).alias("inherited_from")))
