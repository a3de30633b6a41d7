"""Hand-derived cases for the column expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobscope.functions import keywords as kw
from jobscope.functions import parsing as ps
from jobscope.functions import text as tx


def one_col(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_normalize_text(spark):
    got = one_col(spark, ["Fès", "Bac+3", "05/06/2025", "a / b", None, "ﬁne ²"], tx.normalize_text)
    assert got == ["Fes", "Bac3", "05062025", "a  b", "", "fine 2"]


def test_other_cleaned_forms(spark):
    assert one_col(spark, ["Développeur 3D"], tx.ascii_text) == ["dveloppeur d"]
    assert one_col(spark, ["<b>Café</b> C++"], tx.plain_text) == ["café c"]
    assert one_col(spark, ["<b>Café</b> C++"], lambda c: tx.plain_text(c, strip_tags=False)) == ["b café b c"]
    assert one_col(spark, ["CV: rh@x.example http://x.example 5 ans C++"], tx.topic_text) == ["cv ans c++"]


@pytest.mark.parametrize("text,bounds", [
    ("5000-8000 DH", (5000, 8000)), ("5000 à 8000", (5000, 5000)), ("3 000 - 4 000 DH", (0, 4)),
    ("6.500 MAD", (6500, 6500)), ("9000-4000", (9000, 4000)), ("A discuter", (None, None)),
    ("", (None, None)), (None, (None, None)),
])
def test_salary_range(spark, text, bounds):
    df = spark.createDataFrame([(text,)], "s string")
    lo, hi = ps.salary_bounds("s")
    assert tuple(df.select(lo, hi).first()) == bounds


def test_salary_range_joined_digit_groups(spark):
    df = spark.createDataFrame([("3 000 - 4 000 DH",)], "s string")
    lo, hi = ps.salary_bounds("s", join_digit_groups=True)
    assert tuple(df.select(lo, hi).first()) == (3000, 4000)


@pytest.mark.parametrize("text,nums", [
    ("5000 à 8000", (5000, 8000, 5000)), ("3 000 - 4 000 DH", (3, 0, 3)), ("6.500 MAD", (6, 500, 6)),
    ("A discuter", (None, None, None)), (None, (None, None, None)),
])
def test_first_two_numbers(spark, text, nums):
    df = spark.createDataFrame([(text,)], "s string")
    assert tuple(df.select(*ps.first_two_numbers("s")).first()) == nums


def test_salary_bands_and_tiers(spark):
    assert one_col(spark, [0.0, 5000.0, 5000.5, 50000.0, 50001.0, None, -1.0], ps.salary_category, "double") == \
        ["Low", "Low", "Medium", "Very High", "Executive", None, None]
    assert one_col(spark, [0, 2999, 3000, 6000, None], ps.salary_tier, "bigint") == \
        ["Not Specified", "Low (< 3k)", "Medium (3k-6k)", "High (> 6k)", "Not Specified"]


def test_posting_dates(spark):
    june5 = dt.date(2025, 6, 5)
    got = one_col(spark, ["5/6/2025", "05.06.2025", "5 Jun 2025", "June 5, 2025", " 2025-06-05 ", "null", "NaN",
                          "31/02/2025", "Hier", "", None, "2025-06-05T10:00:00"], ps.parse_posting_date)
    assert got == [june5, june5, june5, june5, june5, None, None, None, None, None, None, june5]


def test_url_rule(spark):
    got = one_col(spark, ["https://example.com/a", "ftp://example.com", "/a", "https://a.example/1",
                          "http://localhost:8080/x", "http://10.0.0.1", None, ""], ps.url_valid)
    assert got == [True, False, False, False, True, True, False, False]


def test_language_and_skills(spark):
    df = spark.createDataFrame([("pour les candidats",), ("with the team",), ("xyz",), (None,)], "t string")
    assert [r[0] for r in df.select(kw.language_tag("t")[2]).collect()] == ["french", "english", "unknown", "unknown"]
    skills = one_col(spark, ["JavaScript, MySQL, digital, excellent"], kw.extract_skills)
    assert skills == [["java", "javascript", "sql", "mysql", "excel", "git"]]
    assert one_col(spark, [None], kw.extract_skills) == [[]]


def test_keyword_rules(spark):
    assert one_col(spark, ["Débutant", "Debutant", "Senior manager", "3-5 ans", "10-20 ans", ""],
                   kw.experience_category) == ["Junior", "Unknown", "Senior", "Mid-level", "Junior", "Unknown"]
    assert one_col(spark, ["Bac+3", "Bac3", "Bac+5", "Ingénieur", "Autodidacte", None], kw.education_category) == \
        ["Bachelor", "High School", "High School", "Master", "Other", "Unknown"]
    assert one_col(spark, ["CDI temps partiel", "Stage", "Autre", ""], kw.contract_category) == \
        ["Permanent", "Internship", "Other", "Unknown"]
    assert one_col(spark, ["PME internationale", "PME", None], kw.company_size_category) == \
        ["Large Enterprise", "Medium Enterprise", "Unknown"]
