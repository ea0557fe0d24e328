"""Personal data by weak supervision: votes of simple labelers, weighed by how reliable they prove.

Strict patterns find the base spans, which always stay.  Wider patterns find
more candidates, such as a written-out address or a phone number without a
country code.  A pattern, a form check, a gazetteer and the words before a
candidate each vote for or against it or abstain.  Expectation-maximisation
over the counts of all vote patterns in the corpus estimates how reliable each
labeler is.  A classifier of the spans, their form and the words around them is
fitted to the resulting probabilities and decides on the candidates.  So words
that often come before strict matches count as well, in any language.  There
are at most some hundred vote patterns and ``EXAMPLES`` of each, so what
reaches the driver does not grow with the corpus.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.arrow_text import annotate
from barlake.sources.lake import materialize

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("pattern", "form", "gazetteer", "context")
#: Different candidates of each vote pattern that the classifier is fitted to, about; it counts all of them alike.
EXAMPLES = 500
#: Weights of the classifier, to which features are hashed.
WEIGHTS = 1 << 14
#: Log-odds of a candidate of which nothing is known: it takes more than one vote to outweigh them.
PRIOR = -1.0
#: How strongly weights are drawn to zero.
RIDGE = 0.2

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Candidates beyond the base spans.
_WIDE = {
    "email": re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]{2,63}){1,4}"),
    "ip": re.compile(r"(?<![\w:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])"),
    "card": re.compile(r"(?<![0-9-])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9-])"),
    # Without a country code, as written in North America, France, Spain and Germany.
    "phone": re.compile(r"""(?<![0-9+.-])(?:
        (?:\([0-9]{3}\)\ ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}
        |0[1-9](?:[ .-][0-9]{2}){4}
        |[6-9][0-9]{2}(?:(?:\ [0-9]{3}){2}|(?:\ [0-9]{2}){3})
        |(?:\(0[1-9][0-9]{1,3}\)\ ?|0[1-9][0-9]{1,3}[ /-])[0-9]{3,4}\ ?[0-9]{3,4}
        )(?!-|[.\s]?[0-9])""", re.VERBOSE),
}
#: Endings of domain names beside those of countries, which have two letters.
_ENDINGS = {"com", "org", "net", "edu", "gov", "info", "biz", "name", "app", "dev"}
#: First digits of card numbers in use.
_CARD_STARTS = re.compile(r"4|5[1-5]|2(?:22[1-9]|2[3-9]|[3-6]|7[01]|720)|3[04-9]|6(?:011|2|4[4-9]|5)")
#: Words that come before personal data of each kind, and before other numbers.
_CUES = {
    "email": {"email", "mail", "e-mail", "contact", "write", "courriel", "correo"},
    "ip": {"ip", "address", "host", "server", "from", "client"},
    "card": {"card", "visa", "mastercard", "credit", "debit", "carte", "tarjeta", "karte"},
    "phone": {"phone", "call", "tel", "telephone", "mobile", "cell", "fax", "telefon", "téléphone", "teléfono"},
}
_OTHER_CUES = {"version", "order", "invoice", "isbn", "id", "serial", "token", "part", "ticket", "build", "no"}
_MAY_HOLD = r"[0-9@]|[\[(]at[\])]"


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            yield start, done


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the strict patterns find, in order."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def wide_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further candidates, none of which touches a base span."""
    starts = [a for a, _, _ in base]
    ends = [0, *accumulate((b for _, _, b in base), max)]  # how far the first spans reach
    return sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(_WIDE.values()) for m in pattern.finditer(text)
                  if ends[bisect_left(starts, m.end())] <= m.start())


def votes(text: str, span: tuple[int, int, int], strict: bool) -> str:
    """The kind and each labeler's vote on a span: '+', '-' or '0'."""
    start, kind, end = span
    own, digits = text[start:end], _digits(text[start:end])
    before = re.findall(r"[\w-]+", text[max(0, start - 40):start].lower())[-4:]
    form = (True, bool(digits), luhn(digits), 9 <= len(digits) <= 15 and len(set(digits)) > 2)[kind]
    ending = re.split(r"[^A-Za-z]+", own.rstrip(")] "))[-1].lower()
    known = (len(ending) == 2 or ending in _ENDINGS, None, bool(_CARD_STARTS.match(digits)), None)[kind]
    cues = [word in _CUES[KINDS[kind]] for word in before if word in _CUES[KINDS[kind]] | _OTHER_CUES]
    context = cues[-1] if cues else None  # the nearest cue counts
    return str(kind) + "".join({True: "+", False: "-", None: "0"}[v] for v in (strict or None, form, known, context))


def estimate(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """The probability that each vote pattern marks personal data.

    Expectation-maximisation treats votes as independent given the truth, and
    starts by asking for more than one vote beyond those against.  What a strict
    pattern finds is true, so the other labelers are measured by it as well.
    """
    if not patterns:
        return {}
    names, times = list(patterns), np.array(list(patterns.values()), float)
    vote = np.array([[{"+": 1, "-": -1, "0": 0}[v] for v in name[1:]] for name in names])
    true = np.where(vote[:, 0] > 0, 1, 1 / (1 + np.exp(2.0 - 2.0 * vote.sum(1))))
    for _ in range(rounds):
        odds = np.full(len(names), PRIOR)
        for j in range(vote.shape[1]):
            voted = vote[:, j] != 0  # to abstain says nothing
            for v in (-1, 1):
                here = vote[:, j] == v
                # A labeler is taken to be right more often than not, which settles which side is which.
                # The belief weighs a fifth of its votes, so it is as strong in a large corpus.
                belief = 1 + times[voted].sum() / 5
                for sign, p in ((1, true), (-1, 1 - true)):
                    share = (times[here] @ p[here] + belief * (0.75 if v == sign else 0.25)) / (times[voted] @ p[voted] + belief)
                    odds[here] += sign * np.log(share)
        true = np.where(vote[:, 0] > 0, 1, 1 / (1 + np.exp(-np.clip(odds, -30, 30))))
    return dict(zip(names, true.tolist()))


def features(text: str, span: tuple[int, int, int], vote: str) -> list[int]:
    """What the classifier sees of a span with its votes, as places of weights: its form and the words around it."""
    start, kind, end = span
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", text[start:end]))
    before = ["", "", "", *re.findall(r"[^\W\d_]+", text[max(0, start - 40):start].lower())][-3:]
    after = re.search(r"[^\W\d_]+", text[end:end + 20].lower())
    seen = [("form", vote[2]), ("known", vote[3]), ("context", vote[4]), ("shape", shape), ("next", before[-1]),
            *(("near", word) for word in before), ("after", after[0] if after else "")]
    return [zlib.crc32(f"{kind} {name} {value}".encode("utf-8", "replace")) % WEIGHTS for name, value in seen]


def fit(places: np.ndarray, true: np.ndarray, times: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic classifier of examples (rows of ``places``) that are true with the given probabilities."""
    weights = np.zeros(WEIGHTS)
    if len(places):
        width = places.shape[1]
        total = lambda x: np.bincount(places.ravel(), np.repeat(x, width), WEIGHTS)
        # No step is longer than the curvature allows, so each round comes closer.
        curve = total(times) * width / 4 + RIDGE
        for _ in range(rounds):
            weights += (total(times * (true - probability(places, weights))) - RIDGE * weights) / curve
    return weights


def probability(places: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The probability of personal data for each row of ``places``."""
    return 1 / (1 + np.exp(-np.clip(PRIOR + weights[places].sum(-1), -30, 30)))


def _holding(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Texts that may hold personal data at all, with their places."""
    for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _MAY_HOLD), False).to_numpy(zero_copy_only=False)):
        yield int(i), texts[int(i)].as_py()


def learn(docs: DataFrame) -> np.ndarray:
    """The classifier's weights, learned from all candidates in the texts of ``docs`` without any labels."""

    def found(texts: pa.Array) -> dict[str, object]:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for i, text in _holding(texts):
            base = base_spans(text)
            for spans, strict in ((base, True), (wide_spans(text, base), False)):
                for span in spans:
                    vote = votes(text, span, strict)
                    out[i].append({"votes": vote, "places": features(text, span, vote)})
        return {"candidates": out}

    candidates = annotate(docs.select("text"), found, "candidates array<struct<votes:string,places:array<int>>>")
    examples = materialize(candidates.select(F.inline("found.candidates")).groupBy("votes", "places").agg(F.count("*").alias("times")))
    patterns = {r.votes: r for r in examples.groupBy("votes").agg(
        F.sum("times").alias("times"), F.count("*").alias("different")).orderBy("votes").collect()}
    true = estimate({v: r.times for v, r in patterns.items()})
    if not true:
        return np.zeros(WEIGHTS)
    # A share of each pattern's examples, chosen by checksum; together they weigh no more than EXAMPLES.
    share = {v: min(1.0, EXAMPLES / r.different) for v, r in patterns.items()}
    shares = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))
    chosen = examples.filter(F.pmod(F.xxhash64("votes", "places"), F.lit(1 << 30)) < shares[F.col("votes")] * (1 << 30))
    rows = sorted(chosen.collect())
    weight = {v: min(1.0, EXAMPLES / r.times) / share[v] for v, r in patterns.items()}
    return fit(np.array([r.places for r in rows], np.int64), np.array([true[r.votes] for r in rows]),
               np.array([r.times * weight[r.votes] for r in rows]))


def find_personal_data(docs: DataFrame, weights: np.ndarray, least: float = 0.5) -> DataFrame:
    """``row`` with ``found.base`` and ``found.spans``: personal data in each whole text, as (kind, start, end).

    Offsets are in characters, ends exclusive; spans are ordered by start, then
    by kind.  ``spans`` holds all base spans and the candidates to which the
    classifier's ``weights`` give at least the probability ``least``.  A null or
    empty text has none, and repeated rows have the same.
    """

    def found(texts: pa.Array) -> dict[str, object]:
        as_rows = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
        base: list[list[dict]] = [[] for _ in range(len(texts))]
        every: list[list[dict]] = [[] for _ in range(len(texts))]
        for i, text in _holding(texts):
            own = base_spans(text)
            more = wide_spans(text, own)
            if more:
                places = np.array([features(text, s, votes(text, s, False)) for s in more])
                more = [s for s, p in zip(more, probability(places, weights)) if p >= least]
            base[i], every[i] = as_rows(own), as_rows(sorted(own + more))
        return {"base": base, "spans": every}

    span = "array<struct<kind:string,start:long,end:long>>"
    return annotate(docs, found, f"base {span}, spans {span}")
