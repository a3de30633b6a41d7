"""Per-record jobs over raw scraped records.

Raw records keep the sites' text as extracted: accents, mixed case, stray
spaces, unparsed dates and salaries. These jobs parse or classify each record
and keep one output row per input row (repeats included), keyed by
``(run_id, position)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.functions import keywords as kw
from jobscope.functions import parsing as ps
from jobscope.functions.text import WS, collapse_ws
from jobscope.sources.tables import read_table

KEY = ["run_id", "position"]


def parse_salary_range(records: DataFrame, join_digit_groups: bool = False) -> DataFrame:
    """Salary bounds read from the raw salary text (not reordered)."""
    low, high = ps.salary_bounds("salary", join_digit_groups)
    return records.select(*KEY, low.alias("salary_min"), high.alias("salary_max"))


def extract_numbers(records: DataFrame) -> DataFrame:
    """First and second digit runs of the salary text, and the first alone."""
    low, high, first = ps.first_two_numbers("salary")
    return records.select(*KEY, low.alias("low"), high.alias("high"), first.alias("first_number"))


def parse_posting_dates(records: DataFrame, formats=None) -> DataFrame:
    """Raw posting-date text parsed with the ordered format list."""
    return records.select(*KEY, ps.parse_posting_date("date_posted", formats).alias("date_posted"))


def resolve_urls(records: DataFrame) -> DataFrame:
    """Whether each record's url satisfies the collector's url rule."""
    return records.select(*KEY, "url", ps.url_valid("url").alias("url_valid"))


def categorize_postings(records: DataFrame) -> DataFrame:
    """Experience, education, contract and company-size categories of the raw text."""
    return records.select(
        *KEY,
        kw.experience_category("experience").alias("experience_category"),
        kw.education_category("education_level").alias("education_category"),
        kw.contract_category("contract_type").alias("contract_category"),
        kw.company_size_category("company_type").alias("company_size_category"))


# Labelled sections of classified descriptions: (label pattern, stop labels).
SECTION_PATTERNS = {
    "job_missions": (r"Missions principales?", ["Profil recherché", "Conditions"]),
    "requirements": (r"Profil recherché", ["Conditions", "Expérience"]),
    "work_conditions": (r"Conditions?", ["Domaine", "Annonceur"]),
}
PHONE_PATTERN = r"(\p{Nd}{3}-\p{Nd}\*+|\p{Nd}{10,})"


def between(text: Column, label: str, stop: str) -> Column:
    """What stands between the first ``label`` and the first ``stop`` after it, or the end.
    NULL when the label is absent; an empty section gives ''."""
    after = F.get(F.split(text, label, 2), 1)
    return F.split(after, stop, 2)[0]


def section(text: Column, label: str, stops: list[str]) -> Column:
    """A labelled section up to the next stop label, case ignored, with
    whitespace runs as one space and trimmed ends."""
    return collapse_ws(between(text, rf"(?iu){label}[{WS}]*:", rf"(?iu){'|'.join(stops)}"))


def description_sections(text: Column) -> dict[str, Column]:
    blank = text.isNull() | (text == "")
    out = {"phone_number": F.when(text.rlike(PHONE_PATTERN), F.regexp_extract(text, PHONE_PATTERN, 1))}
    for name, (label, stops) in SECTION_PATTERNS.items():
        out[name] = section(text, label, stops)
    out["city"] = F.regexp_replace(between(text, rf"Ville[{WS}]*:[{WS}]*", r"\n"), f"^[{WS}]+|[{WS}]+$", "")
    return {k: F.when(~blank, v) for k, v in out.items()}


def split_description_sections(records: DataFrame) -> DataFrame:
    """Phone number, missions, required profile, working conditions and city
    taken from the raw description by their French labels."""
    cols = description_sections(F.col("description"))
    return records.select(*KEY, *[cols[k].alias(k) for k in
                                  ["phone_number", "job_missions", "requirements", "work_conditions", "city"]])


# --- runnable jobs ------------------------------------------------------------

def _records(spark, base_dir, columns):
    return read_table(spark, base_dir, "scraped_records").select(*KEY, *columns)


def parse_salary_range_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_salary_range(_records(spark, base_dir, ["salary"]))


def extract_numbers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_numbers(_records(spark, base_dir, ["salary"]))


def parse_posting_dates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_posting_dates(_records(spark, base_dir, ["date_posted"]))


def resolve_urls_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return resolve_urls(_records(spark, base_dir, ["url"]))


def categorize_postings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return categorize_postings(_records(spark, base_dir, ["experience", "education_level", "contract_type",
                                                          "company_type"]))


def split_description_sections_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_description_sections(_records(spark, base_dir, ["description"]))
