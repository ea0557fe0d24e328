"""Boilerplate lines by site-relative frequency.

A line that stands on a large share of a site's pages is navigation, a footer
or an advertisement rather than text.  Shares are taken per host.  As the
shares of a host's lines add up to the mean number of lines on its pages, only
few lines can exceed a ratio: each host's list of them is as short as a page,
and one join brings it to the pages.  The pages of a large host are dealt over
several tasks, each of which gets the list.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.arrow_text import annotate
from barlake.sources.lake import materialize

RATIO = 0.3
#: Pages that must hold a line before it can be boilerplate.
LEAST_PAGES = 3

#: Hosts with more than one in so many of all pages are dealt over several tasks; there can't be more such hosts.
PARTS = 1000

_HIDES = re.compile(r"<!--|<(script|style|head)\b", re.I)
_SHOWS = {None: re.compile("-->")} | {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "head")}
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|td|th|table|nav|article|section|header|footer|body|html)\b[^>]*>", re.I)
_TAG = re.compile(r"<[^>]*>")


def _without_hidden(page: str) -> str:
    """``page`` with a space for each comment, script, style and head; what is never closed stays."""
    out, done, at, unclosed = [], 0, 0, set()
    while found := _HIDES.search(page, at):
        kind, at = found[1] and found[1].casefold(), found.end()
        if kind in unclosed:
            continue
        if close := _SHOWS[kind].search(page, at):
            out += [page[done:found.start()], " "]
            done = at = close.end()
        else:
            unclosed.add(kind)
    return "".join(out) + page[done:]


def _replace(tags: re.Pattern, by: str, page: str) -> str:
    last = page.rfind(">") + 1  # no tag ends after it, however many begin there
    return tags.sub(by, page[:last]) + page[last:]


def page_lines(page: str | None) -> list[str]:
    """The visible lines of a page, without white space around them, in time proportional to its length."""
    text = html.unescape(_replace(_TAG, "", _replace(_BREAK, "\n", _without_hidden(page or ""))))
    return [line for part in text.split("\n") if (line := part.strip())]


def drop_boilerplate(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``row`` without its html, ``found.lines`` that stay, and ``found.dropped``, the number that go, for each of ``pages`` (url, html).

    A line goes if more than ``ratio`` of its host's pages hold it, and at least
    ``least_pages``.  A page without a valid address has no host and keeps its
    lines; a page without text has none; repeated rows count as pages.
    """
    found = annotate(pages, lambda texts: {"lines": [page_lines(t) for t in texts.to_pylist()]}, "lines array<string>", "html")
    row = F.col("row").dropFields("html")  # its lines take its place
    own = materialize(found.select(row.alias("row"), "found.lines", F.lower(F.try_parse_url("row.url", F.lit("HOST"))).alias("host"),
                                   F.monotonically_increasing_id().alias("turn")))
    total = own.filter("host is not null").groupBy("host").agg(F.count("*").alias("pages"))
    share = F.col("pages") * PARTS / max(own.count(), 1)
    large = F.broadcast(total.filter(share > 1).select("host", F.col("pages").alias("many"), F.ceil(share).alias("parts")))

    line = F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line")
    held = own.filter("host is not null").select("host", line).groupBy("host", "line").agg(F.count("*").alias("n"))
    # A large host's rare lines go before the join, so that no host gathers all its lines in one task.
    often = (held.filter(F.col("n") >= least_pages).join(large, "host", "left")
             .filter(F.col("many").isNull() | (F.col("n") > ratio * F.col("many")))
             .join(total, "host").filter(F.col("n") > ratio * F.col("pages")))
    lists = often.groupBy("host", "parts").agg(F.collect_set("line").alias("often")).select(
        "host", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("part"), "often")
    kept = F.when(F.col("often").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("often", F.xxhash64(x))))
    parts = F.when(F.col("host").isNull(), PARTS).otherwise(F.coalesce("parts", F.lit(1)))
    dealt = own.join(large, "host", "left").withColumn("part", F.pmod("turn", parts))
    return dealt.join(lists, ["host", "part"], "left").withColumn("kept", kept).select("row", F.struct(
        F.col("kept").alias("lines"), (F.size("lines") - F.size("kept")).cast("long").alias("dropped")).alias("found"))
