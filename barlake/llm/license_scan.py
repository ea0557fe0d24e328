"""Licence notices in texts, by Dice coefficient of word bigrams.

Each line of a text is compared with licence templates, and the text as a
whole if no line is a notice.  Then each template is compared with the runs of
as many words, which may begin and end within lines.  Of two sets with Dice coefficient ``d`` neither is larger than
``2 / d - 1`` times the other, so their sizes alone rule out most templates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barlake.llm.arrow_text import ALPHANUMERIC, Words, annotate, shingles, split_words

LEAST_DICE = 0.8

_GNU_NOTICE = "This work is licensed under the GNU {0}General Public License, version {1}."
#: The GNU licences by the word before "General" and their versions.
GNU = {"AGPL-3.0": ("Affero ", "3"), "GPL-1.0": ("", "1"), "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.0": ("Library ", "2"),
       "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3")}
#: Creative Commons licences by what they ask for, each in versions 2.0 to 4.0.
CREATIVE_COMMONS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")

#: Short notices by which texts state their licence.
TEMPLATES = {
    "All rights reserved": "All rights reserved.",
    "Apache-1.1": "Licensed under the Apache License, Version 1.1.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Released under the 2-Clause BSD License.",
    "BSD-3-Clause": "Released under the 3-Clause BSD License.",
    "ISC": "Released under the ISC License.",
    "MIT": "Released under the MIT License.",
    "MPL-1.1": "Licensed under the Mozilla Public License, Version 1.1.",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0.",
    **{name: _GNU_NOTICE.format(*words) for name, words in GNU.items()},
    **{f"CC-{terms}-{version}": f"Licensed under CC {terms} {version}." for terms in CREATIVE_COMMONS for version in ("2.0", "2.5", "3.0", "4.0")},
}

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General Public
License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0}General Public License for more details."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. {0}THIS
SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_CC_TERMS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
_CC_NAMES = {terms: "-".join(_CC_TERMS[t] for t in terms.split("-")) for terms in CREATIVE_COMMONS}
_CC_REACH = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

#: Permission texts, file headers and notices that spell out the licence's name.
TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License.""",
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format("""3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """),
    **{f"CC-{terms}-{version}": f"This work is licensed under a Creative Commons {name} {version} {reach} License."
       for terms, name in _CC_NAMES.items() for version, reach in _CC_REACH.items()},
    **{name: _GNU.format(*words) for name, words in GNU.items()},
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE
AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to
do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}

#: When the GNU licences appeared, and the years of their copyright.
_GNU_DATES = {"AGPL-3.0": ("19 November 2007", "2007"), "GPL-1.0": ("February 1989", "1989"), "GPL-2.0": ("June 1991", "1989, 1991"),
              "GPL-3.0": ("29 June 2007", "2007"), "LGPL-2.0": ("June 1991", "1991"), "LGPL-2.1": ("February 1999", "1991, 1999"),
              "LGPL-3.0": ("29 June 2007", "2007")}

#: How the full texts of long licences begin.
OPENINGS = {
    "Apache-2.0": """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION,
AND DISTRIBUTION""",
    **{f"CC-{terms}-4.0": f"""Creative Commons {name} 4.0 International Public License By exercising the Licensed Rights (defined below), You
accept and agree to be bound by the terms and conditions of this Creative Commons {name} 4.0 International Public License"""
       for terms, name in _CC_NAMES.items()},
    **{name: f"GNU {GNU[name][0]}General Public License Version {GNU[name][1]}, {date} Copyright (C) {years} Free Software Foundation, Inc."
       for name, (date, years) in _GNU_DATES.items()},
    "MPL-2.0": """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity that creates,
contributes to the creation of, or owns Covered Software.""",
}


def bigram_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct bigrams of each text's words, as sorted hashes."""
    words = split_words(texts, ALPHANUMERIC)
    at, code = shingles(words, 2)
    first = np.searchsorted(at, words.first)
    return [np.unique(code[a:b]) for a, b in zip(first, first[1:])]


def best_template(own: np.ndarray, templates: dict[str, np.ndarray], least: float) -> tuple[str, float] | None:
    """The template most like a bigram set, the first by name of equals, if any reaches ``least``."""
    found = None
    for name, other in templates.items():
        small, large = sorted((len(own), len(other)))
        if small * (2 / least - 1) >= large > 0:
            dice = 2 * len(np.intersect1d(own, other, assume_unique=True)) / (small + large)
            if dice >= least and (found is None or dice > found[1]):
                found = name, dice
    return found


def alike_runs(words: Words, templates: dict[tuple, tuple[int, np.ndarray]], least: float) -> list[tuple]:
    """(-shared bigrams, -dice, template, text, first word, word after the last) of runs like a template (words, bigrams), best first.

    A run has as many words as its template, or ends with its text, and begins
    with a bigram of the template.
    """
    at, code = shingles(words, 2)
    known = np.flatnonzero(np.isin(code, np.concatenate([np.zeros(0, np.uint64), *(own for _, own in templates.values())])))
    doc, found = words.doc, []
    for name, (size, own) in templates.items():
        hits = known[np.isin(code[known], own)]
        if not len(hits) or not len(own):
            continue
        end = np.minimum(at[hits] + size, words.first[doc[at[hits]] + 1])
        last = np.searchsorted(at, end - 1)
        enough = np.searchsorted(hits, last) - np.arange(len(hits)) >= len(own) / (2 / least - 1) - 1e-9
        for i in np.flatnonzero(enough):
            run = np.unique(code[hits[i]:last[i]])
            shared = len(np.intersect1d(run, own, assume_unique=True))
            dice = 2 * shared / (len(run) + len(own))
            if dice >= least:
                found.append((-shared, -dice, name, int(doc[at[hits[i]]]), int(at[hits[i]]), int(end[i])))
    return sorted(found)


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = LEAST_DICE,
                  texts: dict[str, str] = TEXTS, openings: dict[str, str] = OPENINGS) -> DataFrame:
    """``row`` with ``found``: number of lines, and each notice's first line (from 0; -1: the whole text), licence and dice.

    Words are runs of letters and digits after lower-casing A-Z.  A null text
    has no lines; a template of fewer than two words is never found.
    """
    known_texts = {(n, kind): text for kind, own in (("notice", templates), ("opening", openings), ("text", texts)) for n, text in own.items()}
    names = sorted(known_texts)
    written = pa.array([known_texts[n] for n in names], pa.string())
    sets = dict(zip(names, bigram_sets(written)))
    runs = dict(zip(names, zip(split_words(written, ALPHANUMERIC).counts.tolist(), sets.values())))
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets.values()]))

    def found(texts: pa.Array) -> dict[str, object]:
        lines = pc.split_pattern(texts, "\n")
        counts = pc.fill_null(pc.list_value_length(lines), 0).to_numpy(zero_copy_only=False)
        first = np.cumsum(counts) - counts
        notices: list[list[dict]] = [[] for _ in range(len(texts))]
        flat = lines.flatten()
        for parts, doc, line in ((flat, np.repeat(np.arange(len(texts)), counts), np.arange(len(flat)) - np.repeat(first, counts)),
                                 (texts, np.arange(len(texts)), np.full(len(texts), -1))):
            words = split_words(parts, ALPHANUMERIC)
            at, code = shingles(words, 2)
            alike = np.bincount(words.doc[at[np.isin(code, known)]], minlength=len(parts))
            maybe = np.flatnonzero(alike)
            if parts is texts:
                maybe = np.array([i for i in maybe if counts[i] > 1 and not notices[i]], np.int64)
            for i, own in zip(maybe, bigram_sets(parts.take(pa.array(maybe)))):
                if hit := best_template(own, sets, least):
                    notices[doc[i]].append({"line": int(line[i]), "license": hit[0][0], "dice": hit[1]})
        # The last words are those of the whole texts.
        breaks, inner = np.flatnonzero(words.data == 0x0A), np.maximum(counts - 1, 0)
        line_of = np.searchsorted(breaks, words.start) - np.repeat(np.cumsum(inner) - inner, words.counts)
        taken: dict[int, list[tuple]] = {}
        for shared, dice, (name, _), doc, begin, end in alike_runs(words, runs, least):
            if doc not in taken:
                lines_ = line_of[words.first[doc]:words.first[doc + 1]]
                taken[doc] = [(0, len(words.hash), name, np.inf) if n["line"] < 0 else
                              (*(words.first[doc] + np.searchsorted(lines_, [n["line"], n["line"] + 1])), n["license"], None)
                              for n in notices[doc]]
            near = [(other, b - a - 1 if size is None else size, size is None) for a, b, other, size in taken[doc] if begin < b and a < end]
            same = [of_line for other, _, of_line in near if other == name]
            if all(other == name or -shared > size for other, size, _ in near) and all(same):
                # A notice found in one of its lines already now holds all of them.
                taken[doc].append((begin, end, name, -shared))
                if not same:
                    notices[doc].append({"line": int(line_of[begin]), "license": name, "dice": -dice})
        for doc in taken:
            notices[doc].sort(key=lambda n: n["line"])
        return {"n_lines": counts, "notices": notices}

    return annotate(docs, found, "n_lines long, notices array<struct<line:long,license:string,dice:double>>")
