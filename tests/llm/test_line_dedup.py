"""Boilerplate against counts in a dictionary."""

from __future__ import annotations

import html
import random
import re
import time
from collections import Counter, defaultdict

from barlake.llm import line_dedup as d

PAGE = "page_id long, url string, html string, found string"


def test_lines_that_a_site_repeats_go(spark):
    rows = [(i, f"https://A.example/{i}", f"<nav><a href='/'>Home &amp; News</a></nav><p>text {i}<p>text {i}", "x") for i in range(10)]
    rows += [(20 + i, f"http://b.example:80/{i}", f"<p>Home &amp; News</p>{'<p>often' if i < 3 else ''}<script>x<p>y</script><!--z-->", None)
             for i in range(2)]
    rows += [(30, None, "<p>Home &amp; News", None), (31, "no address", "<b>bold</b> text", None), (32, "https://a.example/", None, None)]
    got = {r.page_id: (r["lines"], r.dropped) for r in
           d.drop_boilerplate(spark.createDataFrame(rows, PAGE)).select("row.page_id", "found.*").collect()}
    assert all(got[i] == ([f"text {i}"] * 2, 1) for i in range(10))
    assert got[20] == (["Home & News", "often"], 0)  # too few pages to tell
    assert got[30] == (["Home & News"], 0) and got[31] == (["bold text"], 0) and got[32] == ([], 0)


def test_ratio_is_of_the_hosts_pages(spark):
    rows = [(i, "https://a.example/", "<p>" + "".join(f"<p>line {k}" for k in range(10) if i < 4 * k), None) for i in range(20)]
    got = {r.page_id: r["lines"] for r in
           d.drop_boilerplate(spark.createDataFrame(rows, PAGE), ratio=0.4).select("row.page_id", "found.*").collect()}
    # Line k stands on min(4 k, 20) of 20 pages; those on more than 8 go.
    assert got == {i: [f"line {k}" for k in (1, 2) if i < 4 * k] for i in range(20)}
    assert d.drop_boilerplate(spark.createDataFrame([], PAGE)).count() == 0


def plain_lines(page):
    page = re.sub(r"<!--.*?-->|<(script|style|head)\b.*?</\1\s*>", " ", page, flags=re.S | re.I)
    page = re.sub(r"</?(p|div|li)\b[^>]*>", "\n", page, flags=re.I)
    return [x.strip() for x in html.unescape(re.sub(r"<[^>]*>", "", page)).split("\n") if x.strip()]


def test_lines_equal_plain_patterns():
    draw = random.Random(5)
    parts = ["<", ">", "<!--", "-->", "<script", "</script >", "<STYLE>", "</style>", "<p>", "</DIV a=1>", "<b>", "x", " ", "\n", "&lt;", "<head>", "<li"]
    for _ in range(20_000):
        page = "".join(draw.choices(parts, k=draw.randint(0, 12)))
        assert d.page_lines(page) == plain_lines(page), page


def test_long_pages_of_unclosed_tags_take_seconds():
    begun = time.monotonic()
    for part in ("<", "<!--", "<script>", "<p ", "</script <style", "< <!-- <p"):
        d.page_lines(part * (1_000_000 // len(part)) + "<p>")
    assert time.monotonic() - begun < 30


def test_large_hosts_are_dealt_over_tasks_with_the_same_result(spark):
    draw = random.Random(6)
    hosts = ["hot.example"] * 6 + ["b.example", "c.example", None]
    rows = [(i, (h := draw.choice(hosts)) and f"https://{h}/{i % 50}", "".join(f"<p>{min(draw.randint(0, 9), draw.randint(0, 9))}" for _ in range(6)), None)
            for i in range(400)]
    rows += rows[:20]  # repeated rows count as pages
    pages, held = Counter(), defaultdict(Counter)
    for _, url, page, _ in rows:
        if url:
            pages[url.split("/")[2]] += 1
            held[url.split("/")[2]].update(set(plain_lines(page)))
    often = {h: {x for x, n in lines.items() if n >= 3 and n > 0.5 * pages[h]} for h, lines in held.items()}
    want = sorted((i, [x for x in plain_lines(page) if not url or x not in often[url.split("/")[2]]]) for i, url, page, _ in rows)
    got = d.drop_boilerplate(spark.createDataFrame(rows, PAGE), ratio=0.5).select("row.page_id", "found.lines").collect()
    assert sorted((r.page_id, r["lines"]) for r in got) == want and any(often.values())
