"""License notices in documents, found by patience alignment with the notices' own wording.

A notice and a stretch of text are aligned on the words that occur once in both; the longest run of
them in the same order is kept, and the gaps between are aligned in the same way. The share of the
notice's words that align is its coverage. Only stretches that hold enough of a notice's words to
reach the wanted coverage are aligned, which no text with a sufficient match fails.

Notices of different licenses often differ in a word or a digit only. The words that name the license
and its version, in double braces in a notice, must therefore all be there with no other word between
them; the alignment covers the words around.
"""

from __future__ import annotations

import bisect
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.llm.text_blocks import WORD_CHARACTERS, text_blocks, word_hashes

_LATER = ("or later", "or any later version", "or (at your option) any later version")


def _license_names() -> Iterator[tuple[str, str]]:
    """SPDX identifiers with the names that texts use for the license."""
    yield from [
        ("MIT", "MIT License"), ("MIT-0", "MIT No Attribution License"), ("MIT-0", "MIT-0 License"), ("ISC", "ISC License"),
        ("Unlicense", "Unlicense"), ("Zlib", "zlib License"), ("0BSD", "Zero-Clause BSD License"), ("0BSD", "0BSD License"),
        ("BSD", "BSD License"), ("BSD-2-Clause", "Simplified BSD License"), ("BSD-3-Clause", "New BSD License"),
        ("BSD-3-Clause", "Modified BSD License"), ("CC0-1.0", "CC0 1.0"), ("CC0-1.0", "Creative Commons Zero 1.0")]
    for n in "234":
        yield from ((f"BSD-{n}-Clause", name) for name in (f"BSD {n}-Clause License", f"{n}-Clause BSD License"))
    for short, name, versions in [("Apache", "Apache License", ("1.1", "2.0")), ("MPL", "Mozilla Public License", ("1.0", "1.1", "2.0")),
                                  ("EPL", "Eclipse Public License", ("1.0", "2.0")), ("Artistic", "Artistic License", ("1.0", "2.0")),
                                  ("EUPL", "European Union Public Licence", ("1.1", "1.2"))]:
        for version in versions:
            yield from ((f"{short}-{version}", form) for form in (
                f"{name}, Version {version}", f"{name} {version}", f"{name} v{version}", f"{short} {version}", f"{short} v{version}"))
    for short, name, versions in [("GPL", "General Public License", ("1.0", "2.0", "3.0")), ("AGPL", "Affero General Public License", ("3.0",)),
                                  ("LGPL", "Lesser General Public License", ("2.1", "3.0")), ("LGPL", "Library General Public License", ("2.0",))]:
        yield from ((short, form) for form in (f"GNU {name}", f"GNU {short}", short))
        for version in versions:
            for number in {version, version.removesuffix(".0")}:
                for form in (f"GNU {name}, version {number}", f"GNU {name} v{number}", f"GNU {name} {number}", f"GNU {short} v{number}",
                             f"GNU {short} version {number}", f"{short} version {number}", f"{short} v{number}", f"{short}v{number}", f"{short} {number}"):
                    yield f"{short}-{version}", form
                    yield from ((f"{short}-{version}-or-later", f"{form} {later}") for later in _LATER)
    for short, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            yield from ((f"CC-{short}-{version}", form) for form in (f"CC {short} {version}", f"Creative Commons {name} {version}"))


def _free_software(name: str, version: str) -> str:
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the {{{{GNU {name}}}}} as published by "
            f"the Free Software Foundation, either {{{{version {version}}}}} of the License, or (at your option) any later version")


#: Common wording of license notices, by SPDX identifier (without a version where the notice has none).
NOTICES = [
    ("Apache-2.0", "Licensed under the {{Apache License, Version 2.0}}"),
    ("MIT", "Released under the {{MIT License}}"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("GPL-3.0", "This work is licensed under the {{GNU General Public License, version 3}}"),
    ("GPL-2.0-or-later", _free_software("General Public License", "2")),
    ("GPL-3.0-or-later", _free_software("General Public License", "3")),
    ("AGPL-3.0-or-later", _free_software("Affero General Public License", "3")),
    ("LGPL-2.1-or-later", _free_software("Lesser General Public License", "2.1")),
    ("LGPL-3.0-or-later", _free_software("Lesser General Public License", "3")),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is {{free and unencumbered}} software released into the public domain"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {{Mozilla Public License, v. 2.0}}"),
    ("BSL-1.0", "This software is distributed under the {{Boost Software License, Version 1.0}}"),
    ("CC-BY-4.0", "Licensed under {{CC BY 4.0}}"),
    ("CC-BY-NC-4.0", "Licensed under {{CC BY-NC 4.0}}"),
]
#: The same with a line for every name of a license.
ALL_NOTICES = list(dict.fromkeys([*NOTICES, *(
    (license_id, f"{verb} under {'' if license_id.startswith('CC') else 'the '}{{{{{name}}}}}")
    for license_id, name in _license_names() for verb in ("Licensed", "Released"))]))
MIN_COVERAGE = 0.8

_FOUND = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("coverage", T.DoubleType()),
    T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType())]))


def patience_align(a: list, b: list) -> list[tuple[int, int]]:
    """Places (in a, in b) of words that match, in order: common ends, then words unique to both, then the gaps."""
    pairs, work = [], [(0, len(a), 0, len(b))]
    while work:
        a0, a1, b0, b1 = work.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        once = [{word for word, n in Counter(part).items() if n == 1} for part in (a[a0:a1], b[b0:b1])]
        place = {b[k]: k for k in range(b0, b1) if b[k] in once[0] & once[1]}
        anchors = _longest_rise([(k, place[a[k]]) for k in range(a0, a1) if a[k] in place])
        pairs += anchors
        if anchors:
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            work += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges[:-1], edges[1:], strict=True)]
    return sorted(pairs)


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second places rise."""
    tops: list[int] = []
    ends: list[int] = []
    before = []
    for k, (_, place) in enumerate(pairs):
        pile = bisect.bisect_left(tops, place)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [place], [k]
    rise, k = [], ends[-1] if ends else -1
    while k >= 0:
        rise.append(pairs[k])
        k = before[k]
    return rise[::-1]


def _words(text: str) -> np.ndarray:
    return word_hashes(next(text_blocks(pa.array([text]))), WORD_CHARACTERS)[0]


class _Scanner:
    def __init__(self, notices: list[tuple[str, str]], min_coverage: float):
        self.min_coverage, self.notices = min_coverage, []
        #: For each first word of a name: the notices it may belong to, as (license, parts), names being the odd parts.
        self.named: dict[int, list[tuple[str, list[list[int]]]]] = {}
        vocabulary = [np.zeros(0, np.uint64)]
        for license_id, text in notices:
            words = _words(text)
            if not len(words):
                raise ValueError(f"the notice of {license_id} has no words")
            parts = [_words(part).tolist() if part else [] for part in re.split(r"\{\{(.*?)\}\}", text, flags=re.DOTALL)]
            if len(parts) == 1:
                self.notices.append((license_id, parts[0], np.unique(words)))
                vocabulary.append(words)
            elif all(parts[1::2]):
                self.named.setdefault(parts[1][0], []).append((license_id, parts))
            else:
                raise ValueError(f"a name in the notice of {license_id} has no words")
        self.vocabulary = np.unique(np.concatenate(vocabulary))
        self.first_words = np.array(sorted(self.named), np.uint64)
        #: Words on each side of a name that its notice may take up.
        self.reach = 2 * max((sum(map(len, parts)) for named in self.named.values() for _, parts in named), default=0) + 2

    def _around_name(self, parts: list[list[int]], words: list[int], at: int) -> tuple[int, int, int] | None:
        """(matching words, first, end) of a notice whose first name is at a place in a text, if enough of it is there."""
        if words[at:at + len(parts[1])] != parts[1]:
            return None
        size = sum(map(len, parts))
        spare = max(2, size // 4)
        # Backwards, so that of equal words the nearest to the name counts.
        before = words[max(0, at - len(parts[0]) - spare):at][::-1]
        pairs = patience_align(parts[0][::-1], before)
        first = at - 1 - pairs[-1][1] if pairs else at
        matching, end, last = len(pairs) + len(parts[1]), at + len(parts[1]), first + size + spare
        for gap, name in zip(parts[2::2], [*parts[3::2], []], strict=True):
            start = next((k for k in range(end, min(last, len(words)) - len(name) + 1) if words[k:k + len(name)] == name), None) if name else last
            if start is None:
                return None
            pairs = patience_align(gap, words[end:start])
            matching += len(pairs) + len(name)
            end = start + len(name) if name else end + pairs[-1][1] + 1 if pairs else end
        return (matching, first, end) if matching >= self.min_coverage * size else None

    def scan(self, words: np.ndarray, begins: np.ndarray) -> list[list[dict]]:
        """The notices in each text, given the word hashes of all and where each text begins.

        Of notices that overlap, the one with the most matching words counts.
        """
        found: list[list] = [[] for _ in begins[1:]]

        def add(row: int, license_id: str, matching: int, size: int, first: int, n_words: int) -> None:
            found[row].append((matching, {"license": license_id, "coverage": matching / size, "first_word": first, "n_words": n_words}))

        names = np.flatnonzero(np.isin(words, self.first_words, kind="sort"))
        for at, row in zip(names.tolist(), (np.searchsorted(begins, names, "right") - 1).tolist(), strict=True):
            low = max(int(begins[row]), at - self.reach)
            near = words[low:min(int(begins[row + 1]), at + self.reach)].tolist()
            for license_id, parts in self.named[near[at - low]]:
                match = self._around_name(parts, near, at - low)
                if match:
                    matching, first, end = match
                    add(row, license_id, matching, sum(map(len, parts)), low + first - int(begins[row]), end - first)

        places = np.flatnonzero(np.isin(words, self.vocabulary, kind="sort"))
        for license_id, notice, own in self.notices:
            at = places[np.isin(words[places], own, kind="sort")]
            need = int(np.ceil(self.min_coverage * len(notice)))
            # A match spans at most a quarter more words than the notice has; it needs enough of its words.
            span = len(notice) + max(2, len(notice) // 4)
            starts, ends = at[:max(0, len(at) - need + 1)], at[need - 1:]
            dense = starts[ends - starts < span]
            rows = np.searchsorted(begins, dense, "right") - 1
            after = -1
            for first, row in zip(dense.tolist(), rows.tolist(), strict=True):
                if first <= after:
                    continue
                pairs = patience_align(notice, words[first:min(first + span, begins[row + 1])].tolist())
                if len(pairs) >= need and pairs[0][1] == 0:
                    after = first + pairs[-1][1]
                    add(row, license_id, len(pairs), len(notice), first - int(begins[row]), after - first + 1)
        return [_without_overlaps(one) if one else [] for one in found]


def _without_overlaps(found: list[tuple[int, dict]]) -> list[dict]:
    kept: list[dict] = []
    for _, one in sorted(found, key=lambda x: (-x[0], -x[1]["coverage"], x[1]["first_word"], x[1]["license"])):
        if all(one["first_word"] >= x["first_word"] + x["n_words"] or x["first_word"] >= one["first_word"] + one["n_words"] for x in kept):
            kept.append(one)
    return sorted(kept, key=lambda x: x["first_word"])


def find_licenses(documents: DataFrame, notices: list[tuple[str, str]] = ALL_NOTICES, min_coverage: float = MIN_COVERAGE,
                  keep: list[str] | None = None) -> DataFrame:
    """``document`` (a struct of its columns, or of those in ``keep``) and ``licenses`` for every row.

    ``licenses`` lists each notice in the text, in order: its ``license``, ``coverage`` (0 to 1) and
    place by ``first_word`` and ``n_words``. Words are runs of ASCII letters, digits and non-ASCII
    characters; case does not matter. Words in double braces in one of ``notices`` (``{{MIT License}}``)
    must be in the text as they are, with none between. Null and empty texts have none.
    """
    table = documents.select(F.struct(*(keep or documents.columns)).alias("document"), "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(notices, min_coverage)
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words, begins = word_hashes(block, WORD_CHARACTERS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("document").slice(block.first, len(block)), pa.array(scanner.scan(words, begins), kind)], ["document", "licenses"])

    return table.mapInArrow(scan, T.StructType([table.schema["document"], T.StructField("licenses", _FOUND)]))
