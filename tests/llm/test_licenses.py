import itertools

from hypothesis import given
from hypothesis import strategies as st

from reviewscope.llm.licenses import ALL_NOTICES, NOTICES, find_licenses, patience_align

FILLER = "the of and this is a text about under any version to work ".split()


@given(st.lists(st.sampled_from("abcdefg"), max_size=12), st.lists(st.sampled_from("abcdefg"), max_size=12))
def test_alignment_is_a_common_subsequence(a, b):
    pairs = patience_align(a, b)
    assert all(a[p] == b[q] for p, q in pairs)
    assert all(p < r and q < s for (p, q), (r, s) in itertools.pairwise(pairs))
    assert len(patience_align(a, a)) == len(a)


def test_notices_are_found_in_any_surroundings(documents):
    rows, want = [], {}
    for k, (name, text) in enumerate(NOTICES):
        around = " ".join(FILLER * (k + 1))
        changed = text.upper().replace(",", " ,\n").replace("SOFTWARE", "PROGRAM", 1)
        rows += [(10 * k, text), (10 * k + 1, f"{around} {changed}. {around}"), (10 * k + 2, f"{text}. {text}. {around} {text}")]
        want |= {10 * k: [name], 10 * k + 1: [name], 10 * k + 2: [name] * 3}
    rows += [(900, None), (901, ""), (902, " ".join(FILLER * 500)), (903, "the license of the public"), (903, "MIT")]
    found = find_licenses(documents(rows)).collect()
    assert len(found) == len(rows)
    assert {r.document.doc_id: [x.license for x in r.licenses] for r in found} == want | {k: [] for k in range(900, 904)}


def test_licenses_that_differ_in_a_word_are_told_apart(documents):
    want = {
        "Released under the BSD License": ["BSD"],
        "Released under the GNU General Public License": ["GPL"],
        "This work is licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
        "Distributed under the GNU General Public License v3.0 or later": ["GPL-3.0-or-later"],
        "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "Licensed under CC BY 3.0": ["CC-BY-3.0"],
        "Licensed under the Mozilla Public License 2.0": ["MPL-2.0"],
        "Distributed under the MIT License and the license of its parts": ["MIT"],
        "Released under the ISC License": ["ISC"],
        "Released under the Unlicense": ["Unlicense"],
        "Released under the Invented License": [],
        "Licensed under the Apache License, Version 7.0": [],
    }
    found = find_licenses(documents(list(enumerate(want)))).collect()
    assert {r.document.text: [x.license for x in r.licenses] for r in found} == want


def test_every_notice_names_its_own_license(documents):
    found = find_licenses(documents([(k, text) for k, (_, text) in enumerate(ALL_NOTICES)]), keep=["doc_id"]).collect()
    assert {r.document.doc_id: [x.license for x in r.licenses] for r in found} == {k: [name] for k, (name, _) in enumerate(ALL_NOTICES)}


def test_own_notices_and_empty_table(documents):
    table = documents([(1, "one two three four five"), (2, "one two x four five"), (3, "five four three two one")])
    found = find_licenses(table, [("own", "one two three four five")], 0.8, ["doc_id"]).collect()
    assert {r.document.doc_id: [x.coverage for x in r.licenses] for r in found} == {1: [1.0], 2: [0.8], 3: []}
    assert find_licenses(table.limit(0)).count() == 0
