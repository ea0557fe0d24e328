"""Notices in lines and whole texts, and the size bounds against plain Dice."""

from __future__ import annotations

import itertools
import random
import re
import textwrap

import pyarrow as pa
import pytest

from barlake.llm import license_scan as s


def test_notices_are_found_in_their_lines(documents):
    texts = ["Some prose.\nRELEASED under the MIT license!\nmore prose", "Released under the MIT License.", None, "", "the license",
             "Licensed under the Apache License, Version 2.0\n" * 2 + "x", "released under\nthe MIT License", "All rights reserved"]
    rows = {r.doc_id: r for r in s.scan_licenses(documents(texts)).select("row.doc_id", "found.*").collect()}
    found = {i: [(n.line, n.license) for n in r.notices] for i, r in rows.items()}
    assert found == {0: [(1, "MIT")], 1: [(0, "MIT")], 2: [], 3: [], 4: [], 5: [(0, "Apache-2.0"), (1, "Apache-2.0")],
                     6: [(-1, "MIT")], 7: [(0, "All rights reserved")]}
    assert [rows[i].n_lines for i in (0, 2, 3, 5)] == [3, 0, 1, 3]
    assert s.scan_licenses(documents([])).count() == 0


def test_notices_are_found_across_and_within_lines(documents):
    wrapped = lambda name: "\n".join(textwrap.wrap(s.TEXTS[name], 60))
    prose = " ".join(f"word{i}" for i in range(400)) + "\n\n"
    texts = [None, prose + wrapped("MIT") + "\n" + prose, prose + wrapped("BSD-3-Clause") + "\n" + prose,
             prose + "It was released under\nthe MIT License in spring.\n" + prose,
             "Copyright (c) 2020 Ada. All rights reserved.", "\n" + prose + wrapped("GPL-3.0") + "\n" + prose,
             prose + "The rights of all were reserved, and the software is provided to any person."]
    rows = s.scan_licenses(documents(texts, 1)).select("row.doc_id", "found.notices").collect()
    assert {r.doc_id: [(n.line, n.license) for n in r.notices] for r in rows} == {
        0: [], 1: [(2, "MIT")], 2: [(2, "BSD-3-Clause")], 3: [(2, "MIT")], 4: [(0, "All rights reserved")], 5: [(3, "GPL-3.0")], 6: []}


def test_neighbouring_licences_keep_their_names(documents):
    """Versions and kinds of one licence differ in a word or two."""
    names = sorted({*s.TEMPLATES, *s.TEXTS})
    texts = [(k, (s.TEMPLATES if n in s.TEMPLATES else s.TEXTS)[n]) for k, n in enumerate(names)]
    texts += [(100 + k, "Some prose first.\n" + s.TEXTS[n]) for k, n in enumerate(names) if n in s.TEXTS]
    texts += [(200 + k, s.OPENINGS[n] + "\nSome more prose.") for k, n in enumerate(names) if n in s.OPENINGS]
    for r in s.scan_licenses(documents(texts)).select("row.doc_id", "found.notices").collect():
        assert [n.license for n in r.notices] == [names[r.doc_id % 100]]


def test_full_texts_are_known_by_their_openings(documents):
    text = """                    GNU GENERAL PUBLIC LICENSE
                       Version 2, June 1991

 Copyright (C) 1989, 1991 Free Software Foundation, Inc.,
 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed."""
    notice = "Unless noted, this work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License."
    rows = s.scan_licenses(documents([text, text.replace("GENERAL", "AFFERO GENERAL").replace("Version 2, June 1991", "Version 3, 19 November 2007")
                                      .replace("1989, 1991", "2007"), notice])).select("row.doc_id", "found.notices").collect()
    assert {r.doc_id: [n.license for n in r.notices] for r in rows} == {0: ["GPL-2.0"], 1: ["AGPL-3.0"], 2: ["CC-BY-NC-SA-3.0"]}


def test_scan_equals_plain_comparison(documents):
    """Lines against the best template by plain Dice, over notices with words changed, and repeated rows."""
    draw = random.Random(3)
    lines = []
    for _ in range(300):
        words = draw.choice([*s.TEMPLATES.values(), s.TEXTS["MPL-2.0"].replace("\n", " ")]).split()
        for _ in range(draw.randint(0, 2)):
            words[draw.randrange(len(words))] = draw.choice(["new", "General", "3", "License"])
        lines.append(" ".join(words))
    known = {(n, kind): t for kind, own in (("notice", s.TEMPLATES), ("opening", s.OPENINGS), ("text", s.TEXTS)) for n, t in own.items()}
    pairs = lambda text: set(itertools.pairwise(re.findall("[a-z0-9]+", text.lower())))
    dice = lambda a, b: 2 * len(a & b) / (len(a) + len(b))
    sets = {n: pairs(t) for n, t in known.items()}
    rows = s.scan_licenses(documents([(i % 300, lines[i % 300]) for i in range(600)])).select("row.doc_id", "found.notices").collect()
    assert len(rows) == 600
    for r in rows:
        own = pairs(lines[r.doc_id])
        best = max(sorted(sets), key=lambda n: dice(own, sets[n]))
        if dice(own, sets[best]) >= s.LEAST_DICE:
            assert (r.notices[0].license, r.notices[0].dice) == (best[0], pytest.approx(dice(own, sets[best]))), lines[r.doc_id]


@pytest.mark.parametrize("least", [0.5, 0.8, 1.0])
def test_size_bounds_lose_nothing(least):
    names = sorted(s.TEMPLATES)
    sets = dict(zip(names, s.bigram_sets(pa.array([s.TEMPLATES[n] for n in names]))))
    for a, b in itertools.product(names, names):
        x, y = set(sets[a].tolist()), set(sets[b].tolist())
        dice = 2 * len(x & y) / (len(x) + len(y))
        assert s.best_template(sets[a], {b: sets[b]}, least) == ((b, dice) if dice >= least else None)
