"""Inputs at the edge: missing values, constant columns, other time zones, broken pages, folders as tables."""

import datetime as dt
import os
import time

import pytest

from jobscope.functions import parsing
from jobscope.operators.extract import extract_with_layout
from jobscope.operators.findings import headline_findings
from jobscope.operators.profile import correlation_matrix, market_overview, strong_correlations, text_statistics
from jobscope.operators.quality import purge_inactive
from jobscope.operators.records import description_sections
from jobscope.sources.html import parse_html, select
from jobscope.sources.tables import union_by_name
from jobscope.streaming.ingest import current_table_path, ingest_stream_job


@pytest.fixture(params=["America/New_York", "Asia/Tokyo"])
def elsewhere(request, monkeypatch):
    monkeypatch.setenv("TZ", request.param)
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_cutoffs_do_not_follow_the_machine(spark, elsewhere):
    rows = spark.sql("""select id, false is_active, cast(at as timestamp_ntz) updated_at, cast(at as timestamp_ntz) date_scraped,
                        'x' company, 'x' sector, 'x' location
                        from values (1, '2026-03-03 23:59:59'), (2, '2026-03-04 00:00:00'), (3, '2026-05-26 00:00:00') t(id, at)""")
    kept = purge_inactive(rows, 90, dt.datetime(2026, 6, 2))
    assert sorted(r.id for r in kept.collect()) == [2, 3]
    assert market_overview(rows).first().recent_jobs == 1


def test_no_correlation_without_variation(spark):
    rows = spark.createDataFrame([(1.0, 5.0, None), (2.0, 5.0, 3.0), (4.0, 5.0, None)], "a double, b double, c double")
    rows = rows.selectExpr("*", "'' description")
    found = {(r.x, r.y): r.r for r in correlation_matrix(rows, ["a", "b", "c"]).collect()}
    assert found.pop(("a", "a")) == 1.0 and set(found.values()) == {None}
    assert strong_correlations(rows, ["a", "b", "c"]).count() == 0


def test_tag_comes_last(spark):
    both = union_by_name([("x", spark.sql("select 1 a")), ("y", spark.sql("select 2 b"))])
    assert both.columns == ["a", "b", "source"]


@pytest.mark.parametrize("url,valid", [
    ("https://example.com/a", True), ("HTTP://EXAMPLE.com.", True), ("http://" + "a" * 80 + ".com", True),
    ("http://localhost:80?x", True), ("http://1.22.333.4/", True), ("http://a-b.org/x?y", True),
    ("https://example.com\n", False), ("https://example.com/a\n", False), ("https://-a.com", False), ("https://a.example/1", False),
    ("http://a.com:x/", False), ("http://a.com/b c", False), ("ftp://example.com", False), ("/a", False), ("", False), (None, False)])
def test_url_rule(spark, url, valid):
    assert spark.createDataFrame([(url,)], "u string").select(parsing.url_valid("u")).first()[0] is valid


def test_empty_section_does_not_take_the_next(spark):
    text = "Ville : Rabat \nMissions principales :Profil recherché : Bac  +5\nConditions: CDI"
    rows = spark.createDataFrame([(text,)], "t string")
    found = rows.select(*[c.alias(n) for n, c in description_sections(rows.t).items()]).first()
    assert (found.job_missions, found.requirements, found.work_conditions, found.city) == ("", "Bac +5", "CDI", "Rabat")


def test_deep_page():
    page = parse_html("<div>" * 5000 + "<p class='x'>text")
    assert select(page, "p.x")[0].text() == "text" and page.text() == "text"


def test_new_site_keeps_its_own_fields(spark):
    layout = {"item": "div.job", "fields": {"title": {"select": "h2"}, "bonus": {"select": "span.bonus"}}}
    pages = spark.sql("""select 1L fetch_id, 1L run_id, timestamp_ntz'2026-06-02' fetched_at, 'http://x.com' url, 'new' source,
                         'listing' kind, '<div class="job"><h2>Cook</h2><span class="bonus">Meals</span></div>' html""")
    assert [(r.title, r.bonus) for r in extract_with_layout(pages, {"new": layout}).collect()] == [("Cook", "Meals")]


def test_stream_reads_a_folder_of_records(spark, sf0001, tmp_path):
    records = spark.read.parquet(os.path.join(sf0001, "scraped_records.parquet"))
    records.repartition(3).write.parquet(str(tmp_path / "scraped_records.parquet"))
    spark.read.parquet(os.path.join(sf0001, "jobs.parquet")).write.parquet(str(tmp_path / "jobs.parquet"))
    assert ingest_stream_job(spark, str(tmp_path)).count() == ingest_stream_job(spark, sf0001).count() > 140


def test_unreadable_manifest_stops_the_job(spark, tmp_path):
    assert current_table_path(spark, str(tmp_path), "first") == "first"
    (tmp_path / "manifest").mkdir()
    (tmp_path / "manifest" / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        current_table_path(spark, str(tmp_path), "first")
