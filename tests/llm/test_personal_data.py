"""Base spans against plain patterns; labelers that disagree. All personal data here is made up."""

from __future__ import annotations

import random
import re
import time

from barlake.llm import personal_data as p

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    keep = {"email": lambda m: True, "ip": lambda m: all(int(x) <= 255 for x in m.split(".")),
            "card": lambda m: 12 <= len(re.sub(r"\D", "", m)) <= 19 and p.luhn(re.sub(r"\D", "", m)),
            "phone": lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15}
    return sorted((m.start(), k, m.end()) for k, kind in enumerate(PLAIN) for m in re.finditer(PLAIN[kind], text) if keep[kind](m[0]))


def test_base_spans_equal_plain_patterns():
    draw = random.Random(4)
    parts = ["@", "a.b", "a", ".", "-", "+", "1", "23", "255", "256", "(5", ") ", " ", "é", "4111 1111 1111 1111", "x@y.zz", "10.0.0.1", "+1 555 010 9999"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 14)))
        assert p.base_spans(text) == plain_spans(text), text


def test_wide_spans_touch_no_base_span():
    draw = random.Random(7)
    parts = ["555-010-9999", "(555) 010-9999", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 ", " ", ", ", "jo [at] a [dot] com", "x@y.zz", "10.0.0.1"]
    for _ in range(5_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 10)))
        base = p.base_spans(text)
        assert p.wide_spans(text, base) == sorted(
            (m.start(), k, m.end()) for k, pattern in enumerate(p._WIDE.values()) for m in pattern.finditer(text)
            if not any(a < m.end() and m.start() < b for a, _, b in base)), text
    begun = time.monotonic()
    contacts = "jo@a.example, 555-010-9999\n" * 40_000
    assert len(p.wide_spans(contacts, p.base_spans(contacts))) == 40_000 and time.monotonic() - begun < 20


def test_spans_of_documents(documents):
    texts = ["é mail jo@a.example.com or call +1 (555) 010-9999", None, "", "no data", "phone (555) 010-9998, order 555-010-9997",
             "write to jo [at] example [dot] com", "9" * 50_000, "a" * 50_000 + "@", "1.2.3.4 " * 3000] + ["call 555-010-1234 now", "order 555-010-1234 now"] * 30
    docs = documents(texts)
    found = p.find_personal_data(docs, p.learn(docs)).select("row.doc_id", "found.*").collect()
    base = {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in found}
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in found}
    assert base[0] == [("email", 7, 23), ("phone", 32, 49)]
    assert all(base[i] == [] == spans[i] for i in (1, 2, 3, 6, 7))
    assert len(base[8]) == 3000
    assert spans[4] == [("phone", "(555) 010-9998")]
    assert spans[5] == [("email", "jo [at] example [dot] com")] and base[5] == []


def test_reliable_labelers_weigh_more():
    # The second labeler votes against the others at random; the rest agree.
    got = p.estimate({"0++++": 400, "0+-++": 380, "0-+--": 390, "0----": 410})
    assert min(got["0++++"], got["0+-++"]) > 0.9 > 0.1 > max(got["0-+--"], got["0----"])
    assert p.estimate({}) == {}


def test_words_around_settled_spans_count_for_others(documents):
    """'Rufnummer' and 'Bestellung' are in no list of words, but one comes before country codes, the other before 'no'."""
    texts = [f"Unsere Rufnummer +49 30 555010{i}" for i in range(60)] + [f"Unsere Bestellung no 030 555 01{i}" for i in range(10, 70)]
    texts += ["Unsere Rufnummer 030 555 0177", "Unsere Bestellung 030 555 0178"]
    docs = documents(texts)
    found = p.find_personal_data(docs, p.learn(docs)).select("row.doc_id", "found.*").collect()
    assert sorted(r.doc_id for r in found if r.spans) == [*range(60), 120]


def test_number_forms_of_several_countries():
    for text in ("555-010-9999", "(555) 010-9999", "01 99 00 12 34", "01.99.00.12.34", "600 123 456", "912 34 56 78", "030 5550 1234", "(030) 5550123"):
        assert p.wide_spans(f"x {text}.", []) == [(2, 3, 2 + len(text))], text
    for text in ("1 555-010-99991", "2001-01-02 10", "1.555.010.9999", "600 123 4567 8", "std::add", "a::b::c::d"):
        assert p.wide_spans(f"x {text}.", []) == [], text
    assert p.wide_spans("from 2001:db8::1, then", []) == [(5, 1, 16)]


def test_no_rows(documents):
    docs = documents([])
    assert p.find_personal_data(docs, p.learn(docs)).count() == 0
