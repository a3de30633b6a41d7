"""Repair of stored postings, import of the legacy tables and the crawl's work list, against plain Python."""

import hashlib
import re
import unicodedata

import pytest

from jobscope.operators.extract import extract_listings, fetch_failed, page_frontier, pages_to_fetch
from jobscope.sources.tables import read_table


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sf001):
    return sf001.replace("sf0.01", request.param)


def repaired(value):
    """By the rule, one character at a time."""
    kept = re.compile(r"[\w\s.,;:!?\-()]")
    if value is None or all(kept.match(c) and unicodedata.normalize("NFKD", c) == c for c in value):
        return value
    text = re.sub(r"\s+", " ", unicodedata.normalize("NFKD", value)).strip()
    return "".join(c for c in text if kept.match(c))


def test_pages_to_fetch(spark, folder):
    pages = read_table(spark, folder, "web_pages")
    rows, known = pages.collect(), {}
    for r in extract_listings(pages).selectExpr("url", "source").collect():
        if re.match(r"https?://[^/]+\.[a-z]+(/|$)", r.url or ""):
            known[r.url] = (r.source, "detail")
    for r in page_frontier(pages).collect():
        known[r.page_url] = ("board", "listing")
    for r in rows:
        if (r.source, r.kind) == ("classified", "listing"):
            known |= {f"{r.url.split('?')[0]}?pge={n}": ("classified", "listing") for n in range(1, 101)}
    failed, good = {}, set()
    for r in rows:
        heading = re.search(r"(?s)<h1[^>]*>\s*(\d+)", r.html or "")
        if not (r.html or "").strip() or heading and 500 <= int(heading[1]) < 600:
            failed[r.url] = failed.get(r.url, 0) + 1
        else:
            good.add(r.url)
    expected = {(url, *page, failed.get(url, 0)) for url, page in known.items() if url not in good}
    found = pages_to_fetch(pages).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert any(r.attempts for r in found)


def test_failed_fetches(spark):
    html = {1: None, 2: " \n", 3: "<h1 class='x'> <b>503</b> Busy</h1>", 4: "<html><h1>500", 5: "<h1>5000 jobs</h1>", 6: "<h1>404</h1>",
            7: "<!-- <h1>500</h1> --><h1>Jobs</h1><h1>500</h1>", 8: "text"}
    rows = spark.createDataFrame(list(html.items()), "id long, html string")
    assert sorted(r.id for r in rows.where(fetch_failed()).collect()) == [1, 2, 3, 4]
