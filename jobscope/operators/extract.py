"""From fetched pages to raw posting records.

HTML parsing is the one step Spark cannot express, so it runs in Python
workers through ``mapInPandas`` over Arrow batches: each task parses its own
pages (one page in, many records out) and nothing passes through the driver.
Everything around it (choosing pages, picking one detail page per url,
attaching details to listings, numbering records within a run) is ordinary
DataFrame work.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.functions.parsing import url_valid
from jobscope.functions.text import strip_ws
from jobscope.operators.records import description_sections
from jobscope.sources.html import absolute, parse_html, site_root
from jobscope.sources.layouts import (DETAIL_LAYOUTS, LISTING_LAYOUTS, extract_fields, extract_items,
                                      page_links)
from jobscope.sources.tables import read_table

S, L = T.StringType(), T.LongType()
PAGE_KEY = [T.StructField("fetch_id", L), T.StructField("run_id", L),
            T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("page_url", S),
            T.StructField("source", S)]
LISTING_FIELDS = ["post_id", "ad_id", "title", "url", "company", "location", "sector", "fonction",
                  "experience", "education_level", "contract_type", "telework", "date_posted", "pub_end",
                  "time_posted", "posts_proposed", "mission_desc"]
LISTING_SCHEMA = T.StructType(PAGE_KEY + [T.StructField("item_index", T.IntegerType())]
                              + [T.StructField(f, S) for f in LISTING_FIELDS]
                              + [T.StructField("likes", L)])
DETAIL_FIELDS = ["description", "requirements", "salary", "sector", "fonction", "contract_type",
                 "company_type", "education_level", "advertiser"]
DETAIL_SCHEMA = T.StructType(PAGE_KEY + [T.StructField(f, S) for f in DETAIL_FIELDS]
                             + [T.StructField("view_count", L), T.StructField("has_content", T.BooleanType())])
FRONTIER_SCHEMA = T.StructType([T.StructField("fetch_id", L), T.StructField("position", T.IntegerType()),
                                T.StructField("page_url", S)])
# Main content block of a detail page: a page without it (error page, failed
# or truncated fetch) gives no detail.
CONTENT_FIELD = "description"


def _pages(pages: DataFrame, kind: str) -> DataFrame:
    return (pages.where((F.col("kind") == kind) & F.col("html").isNotNull())
            .select("fetch_id", "run_id", "fetched_at", F.col("url").alias("page_url"), "source", "html"))


def extract_with_layout(pages: DataFrame, layouts: dict[str, dict] | None = None,
                        kind: str = "listing") -> DataFrame:
    """One raw record per posting item on listing pages, using the layout of
    each page's site (``layouts`` maps ``source`` to a layout description).
    Fields that only a given layout has follow the common columns, as text."""
    layouts = layouts or LISTING_LAYOUTS
    known = [f.name for f in LISTING_SCHEMA.fields]
    own = sorted({f for layout in layouts.values() for f in layout["fields"]} - set(known))
    schema = T.StructType([*LISTING_SCHEMA.fields, *[T.StructField(f, T.StringType()) for f in own]])
    names = known + own

    def parse(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                layout = layouts.get(rec.source)
                if layout is None:
                    continue
                items = extract_items(parse_html(rec.html), rec.page_url, layout)
                for i, item in enumerate(items):
                    row = {"fetch_id": rec.fetch_id, "run_id": rec.run_id, "fetched_at": rec.fetched_at,
                           "page_url": rec.page_url, "source": rec.source, "item_index": i}
                    row.update({f: item.get(f) for f in LISTING_FIELDS})
                    row.update({f: None if item.get(f) is None else str(item[f]) for f in own})
                    likes = item.get("likes")
                    row["likes"] = likes if likes is not None else (0 if "likes" in layout["fields"] else None)
                    rows.append(row)
            yield pd.DataFrame(rows, columns=names)
    return _pages(pages, kind).mapInPandas(parse, schema)


def extract_listings(pages: DataFrame) -> DataFrame:
    """Posting items of both sites' listing pages, ads and empty items skipped."""
    return extract_with_layout(pages, LISTING_LAYOUTS, "listing")


def extract_detail_pages(pages: DataFrame, layouts: dict[str, dict] | None = None) -> DataFrame:
    """Fields of every fetched detail page (one row per fetch)."""
    layouts = layouts or DETAIL_LAYOUTS
    names = [f.name for f in DETAIL_SCHEMA.fields]

    def parse(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                layout = layouts.get(rec.source)
                if layout is None:
                    continue
                fields = extract_fields(parse_html(rec.html), rec.page_url, layout) or {}
                row = {"fetch_id": rec.fetch_id, "run_id": rec.run_id, "fetched_at": rec.fetched_at,
                       "page_url": rec.page_url, "source": rec.source}
                row.update({f: fields.get(f) for f in DETAIL_FIELDS})
                row["view_count"] = fields.get("view_count")
                row["has_content"] = fields.get(CONTENT_FIELD) is not None
                rows.append(row)
            yield pd.DataFrame(rows, columns=names)
    return _pages(pages, "detail").mapInPandas(parse, DETAIL_SCHEMA)


def latest_details(details: DataFrame, by_run: bool = False) -> DataFrame:
    """One detail row per url (and run, if asked for): the latest fetch that has content.

    ``max_by`` per url aggregates partially, so a url fetched many times is
    reduced on each task before the shuffle.
    """
    good = details.where(F.col("has_content"))
    keys = [F.col("page_url").alias("url"), *([F.col("run_id")] if by_run else [])]
    cols = [c for c in details.columns if c != "page_url" and not (by_run and c == "run_id")]
    return (good.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id")).alias("d"))
            .select("url", *(["run_id"] if by_run else []), "d.*"))


def attach_details(listings: DataFrame, details: DataFrame, by_run: bool = False) -> DataFrame:
    """Listings with the fields of their detail page (left join on url, and on the run with ``by_run``).

    A listing without a valid url or without a readable detail page keeps
    its own fields. For the classified site, missions, required profile,
    conditions, phone and city come from labelled sections of the raw
    description, and the profile section becomes ``requirements``.
    """
    keys = ["url", "run_id"] if by_run else ["url"]
    one = latest_details(details, by_run).select(
        *keys, *[F.col(f).alias(f"d_{f}") for f in DETAIL_FIELDS], F.col("view_count").alias("d_view_count"))
    valid = listings.withColumn("url_ok", url_valid("url"))
    joined = valid.join(one, keys, "left")
    ok = F.col("url_ok") & F.col("d_description").isNotNull()
    sections = description_sections(F.when(ok, F.col("d_description")))
    merged = {}
    for f in DETAIL_FIELDS:
        listing_value = F.col(f) if f in LISTING_FIELDS else F.lit(None).cast("string")
        merged[f] = F.when(ok & F.col(f"d_{f}").isNotNull(), F.col(f"d_{f}")).otherwise(listing_value)
    is_classified = F.col("source") == "classified"
    merged["requirements"] = F.when(ok & is_classified & sections["requirements"].isNotNull(),
                                    sections["requirements"]).otherwise(merged["requirements"])
    keep = [c for c in listings.columns if c not in DETAIL_FIELDS]
    return joined.select(
        *keep, *[v.alias(k) for k, v in merged.items()],
        F.when(ok, F.col("d_view_count")).alias("view_count"),
        *[F.when(is_classified, sections[k]).alias(k) for k in ["phone_number", "job_missions",
                                                                "work_conditions", "city"]])


def number_records(records: DataFrame) -> DataFrame:
    """Give each record its ``position`` in its run: pages in order of
    ``(fetched_at, page url)``, items in page order.

    Only one row per page enters the window (page offsets by running sum of
    item counts), so a run with millions of records is not sorted in one task.
    """
    per_page = records.groupBy("run_id", "fetch_id", "fetched_at", "page_url").agg(
        F.count(F.lit(1)).alias("items"))
    w = Window.partitionBy("run_id").orderBy("fetched_at", "page_url", "fetch_id")
    offsets = per_page.withColumn("offset", F.sum("items").over(w) - F.col("items")).select("fetch_id", "offset")
    return (records.join(offsets, "fetch_id")
            .withColumn("position", (F.col("offset") + F.col("item_index")).cast("int")).drop("offset"))


def page_frontier(pages: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Further listing-page urls announced by each board listing page's page
    selector; a page announcing none yields its own url."""
    src = (pages.where((F.col("source") == "board") & (F.col("kind") == "listing") & F.col("html").isNotNull())
           .select("fetch_id", "url", "html"))

    def parse(batches):
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                values = page_links(parse_html(rec.html), rec.url)
                urls = []
                for v in values:
                    if v and v.startswith("/"):
                        u = absolute(v, site_root(rec.url), "page").replace("/fr/fr/", "/fr/")
                        urls.append(u)
                rows.append((rec.fetch_id, urls))
            yield pd.DataFrame(rows, columns=["fetch_id", "urls"])
    found = src.mapInPandas(parse, "fetch_id bigint, urls array<string>")
    valid = found.select("fetch_id", F.filter("urls", lambda u: url_valid(u)).alias("urls"))
    own = src.select("fetch_id", F.col("url").alias("own"))
    out = (valid.join(own, "fetch_id")
           .select("fetch_id", F.when(F.size("urls") > 0, F.col("urls")).otherwise(F.array("own")).alias("urls")))
    out = out.select("fetch_id", F.posexplode("urls").alias("pos", "page_url")).select(
        "fetch_id", (F.col("pos") + 1).cast("int").alias("position"), "page_url")
    if max_pages is not None:
        out = out.where(F.col("position") <= max_pages)
    return out


def collected_records(pages: DataFrame) -> DataFrame:
    """Raw records of fetched pages: listings with the details that their own run
    fetched, numbered within each run, in the layout of stored scraped records.

    No run depends on a later one, so runs give the same records together or one by one."""
    listings = extract_listings(pages)
    details = extract_detail_pages(pages)
    attached = number_records(attach_details(listings, details, by_run=True))
    return attached.select(
        "run_id", "source", "fetched_at", "position", "post_id", "ad_id", "title", "url", "company",
        "location", "sector", "fonction", "experience", "education_level", "contract_type", "company_type",
        "telework", "salary", "description", "requirements", "date_posted", "pub_end", "time_posted",
        "view_count", "likes", "advertiser", "mission_desc", "posts_proposed", "phone_number", "job_missions",
        "work_conditions", "city", "fetch_id", "page_url")


def fetch_failed(html: str = "html") -> Column:
    """Whether a fetch brought no content: nothing at all, or a page whose first heading is a server error."""
    visible = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", "")
    heading = F.regexp_replace(F.regexp_extract(visible, r"(?is)<h1\b[^>]*>(.*?)(?:</h1|\z)", 1), "<[^>]*>", "")
    return F.coalesce(strip_ws(F.col(html)) == "", F.lit(True)) | strip_ws(heading).rlike(r"\A5[0-9]{2}(?![0-9])")


def pages_to_fetch(pages: DataFrame, classified_pages: int = 100) -> DataFrame:
    """The crawl's open work list: pages it knows of but has no content for.

    Known are the listing pages that the board's page selectors announce, the first
    ``classified_pages`` of each classified listing, and the detail pages of all postings found. Returns
    ``url, source, kind, attempts`` for those never fetched with success; ``attempts`` counts failed fetches.
    """
    board = page_frontier(pages).select(F.col("page_url").alias("url"), F.lit("board").alias("source"), F.lit("listing").alias("kind"))
    numbers = F.sequence(F.lit(1), F.lit(classified_pages))
    classified = (pages.where("source = 'classified' and kind = 'listing'").select(F.substring_index("url", "?", 1).alias("list"))
                  .distinct().select("list", F.explode(numbers).alias("n"))
                  .select(F.concat("list", F.lit("?pge="), "n").alias("url"), F.lit("classified").alias("source"), F.lit("listing").alias("kind")))
    details = extract_listings(pages).where(url_valid("url")).select("url", "source", F.lit("detail").alias("kind"))
    known = board.unionByName(classified).unionByName(details)
    # a url known as both is a listing page
    known = known.groupBy("url").agg(F.min(F.struct((F.col("kind") != "listing").alias("other"), "source", "kind")).alias("page"))
    fetched = pages.groupBy("url").agg(F.count_if(fetch_failed()).alias("failed"), F.count("*").alias("fetches"))
    return (known.join(fetched, "url", "left").where("coalesce(failed = fetches, true)")
            .select("url", "page.source", "page.kind", F.coalesce("failed", F.lit(0)).cast("long").alias("attempts")))


# --- runnable jobs ------------------------------------------------------------

def pages_to_fetch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages_to_fetch(read_table(spark, base_dir, "web_pages"))



def page_frontier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_frontier(read_table(spark, base_dir, "web_pages"))


def extract_listings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_listings(read_table(spark, base_dir, "web_pages"))


def extract_details_job(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = read_table(spark, base_dir, "web_pages")
    return attach_details(extract_listings(pages), extract_detail_pages(pages))


def extract_with_layout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_with_layout(read_table(spark, base_dir, "web_pages"), LISTING_LAYOUTS, "listing")
