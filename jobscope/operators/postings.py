"""Per-posting column jobs over the ``jobs`` table.

Each function takes postings (usually the active ones) and returns one row per
posting with added or replaced columns. They are narrow projections: no
shuffle, whole-stage code generation, and only the columns they read reach
the Parquet scan. The few that need a table-wide figure (the top skills, the
medians) compute it as a bounded aggregate and broadcast it back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope import rules
from jobscope.functions import keywords as kw
from jobscope.functions import parsing as ps
from jobscope.functions import text as tx
from jobscope.operators.common import top_k, with_scalars
from jobscope.sources.tables import load_active

AS_OF = dt.date(2026, 6, 2)


# --- cleaned text -----------------------------------------------------------

def text_variants(postings: DataFrame, col: str = "description") -> DataFrame:
    """The four cleaned forms of one text column (NULL read as '')."""
    return postings.select(
        "id",
        tx.normalize_text(col).alias("normalized"),
        tx.ascii_text(col).alias("ascii"),
        tx.plain_text(col).alias("plain"),
        tx.topic_text(col).alias("topic"),
    )


def clean_text_fields(postings: DataFrame, fields=("title", "description", "company", "location"),
                      min_length: int = 3, keep_other_columns: bool = False) -> DataFrame:
    """Normalized title, description, company and location; results shorter
    than ``min_length`` become ''."""
    cleaned = {f: tx.normalize_min_length(f, min_length) for f in fields}
    if keep_other_columns:
        return postings.withColumns(cleaned)
    return postings.select("id", *[c.alias(f) for f, c in cleaned.items()])


# --- dates and salaries -----------------------------------------------------

def date_columns(date_col: str = "date_posted", as_of: dt.date = AS_OF) -> dict[str, Column]:
    d = F.col(date_col)
    return {
        "days_since_posted": F.datediff(F.lit(as_of), d).cast("int"),
        "month": F.month(d).cast("int"),
        "weekday": F.weekday(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
    }


def date_features(postings: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Days since posting at ``as_of``; month, weekday (Monday 0) and quarter."""
    return postings.select("id", *[c.alias(n) for n, c in date_columns("date_posted", as_of).items()])


def salary_columns(salary_col: str = "salary") -> dict[str, Column]:
    low, high = ps.salary_bounds(salary_col)
    avg = ps.salary_avg(low, high)
    return {
        "salary_min_extracted": low,
        "salary_max_extracted": high,
        "salary_avg": avg,
        "salary_category": ps.salary_category(avg),
    }


def with_salary_avg(postings: DataFrame) -> DataFrame:
    """Add ``salary_avg``: the mean of the bounds parsed from the salary text."""
    low, high = ps.salary_bounds("salary")
    return postings.withColumn("salary_avg", ps.salary_avg(low, high))


def salary_features(postings: DataFrame) -> DataFrame:
    """Parsed salary bounds, their mean and the five-band salary category."""
    return postings.select("id", *[c.alias(n) for n, c in salary_columns().items()])


def salary_tiers(postings: DataFrame) -> DataFrame:
    """Four-level tier of the stored minimum salary."""
    return postings.select("id", ps.salary_tier("salary_min").alias("salary_tier"))


# --- categories -------------------------------------------------------------

def category_columns(experience="experience", education="education_level",
                     contract="contract_type", company_type="company_type") -> dict[str, Column]:
    return {
        "experience_category": kw.experience_category(experience),
        "education_category": kw.education_category(education),
        "contract_category": kw.contract_category(contract),
        "company_size_category": kw.company_size_category(company_type),
    }


def standardize_fields(postings: DataFrame, experience_table=None, city_table=None) -> DataFrame:
    """Exact-lookup experience levels and city names; unmatched values kept."""
    return postings.select(
        "id",
        kw.lookup_or_keep("experience", experience_table or rules.EXPERIENCE_LEVELS).alias("experience_standardized"),
        kw.lookup_or_keep("location", city_table or rules.CITY_ALIASES).alias("location_standardized"),
    )


def sector_label(description: str = "description", title: str = "title",
                 stored: str = "sector", table=None) -> Column:
    text = F.concat(tx.plain_text(description), F.lit(" "), tx.plain_text(title))
    return kw.first_match(text, table or rules.SECTOR_RULES,
                          F.coalesce(F.col(stored), F.lit("Other")), lowercase=False)


def classify_sector(postings: DataFrame, table=None) -> DataFrame:
    """Sector from the first keyword rule found in plain description + title,
    else the stored sector, else ``Other``."""
    return postings.select("id", sector_label(table=table).alias("sector_classified"))


# --- text size, cities, language --------------------------------------------

def text_and_city_columns(cities=None) -> dict[str, Column]:
    cities = cities or rules.FLAG_CITIES
    loc = F.lower(F.col("location"))
    return {
        "title_length": F.length("title").cast("int"),
        "title_word_count": tx.word_count("title"),
        "description_length": F.length("description").cast("int"),
        "description_word_count": tx.word_count("description"),
        **{f"is_{c}": F.coalesce(loc.contains(c), F.lit(False)) for c in cities},
    }


def text_and_city_features(postings: DataFrame, cities=None) -> DataFrame:
    """Character and word counts of title and description; city flags."""
    return postings.select("id", *[c.alias(name) for name, c in text_and_city_columns(cities).items()])


def tag_language(postings: DataFrame) -> DataFrame:
    """French / English / unknown by counting marker substrings."""
    fr, en, lang = kw.language_tag("description")
    return postings.select("id", fr.alias("french_count"), en.alias("english_count"), lang.alias("language"))


# --- skills -----------------------------------------------------------------

SKILLS_FOUND = "skills_found"   # where a table keeps the default skills of its descriptions


def found_skills(postings: DataFrame, skills=None) -> Column:
    """Skills in each description: as stored by :func:`search_skills`, or else searched for in the text."""
    if skills is None and SKILLS_FOUND in postings.columns:
        return F.col(SKILLS_FOUND)
    return kw.extract_skills("description", skills)


def search_skills(postings: DataFrame) -> DataFrame:
    """Add the default skills found, so that several statistics of one stored table need no further search."""
    return postings.withColumn(SKILLS_FOUND, kw.extract_skills("description"))


def with_skills(postings: DataFrame, col: str = "description", skills=None) -> DataFrame:
    s = found_skills(postings, skills) if col == "description" else kw.extract_skills(col, skills)
    return postings.withColumn("skills", s).withColumn("skills_count", F.size("skills").cast("int"))


def extract_skills(postings: DataFrame, skills=None) -> DataFrame:
    """Default skill keywords found in the description, in list order, and their number."""
    return with_skills(postings.select("id", "description"), skills=skills).select("id", "skills", "skills_count")


def extract_taxonomy_skills(postings: DataFrame, taxonomy=None) -> DataFrame:
    """One row per posting and taxonomy skill found in the plain description."""
    found = kw.taxonomy_skills(tx.plain_text("description"), taxonomy)
    return (postings.select("id", F.inline(found))
            .select("id", "skill", "category", F.col("position").cast("int")))


def skill_posting_counts(postings: DataFrame, skills=None) -> DataFrame:
    """``(skill, postings)``: how many postings mention each default skill."""
    return (postings.select(F.explode(found_skills(postings, skills)).alias("skill"))
            .groupBy("skill").agg(F.count(F.lit(1)).alias("postings")))


def top_skill_flags(postings: DataFrame, k: int = 20, skills=None, wide: bool = False) -> DataFrame:
    """For every posting and each of the ``k`` most frequent skills, whether
    the posting mentions it.

    The top list has at most ``k`` rows, so it is broadcast to the postings.
    ``wide=True`` returns one ``has_<skill>`` column per top skill instead.
    """
    with_sk = postings.select("id", kw.extract_skills("description", skills).alias("skills"))
    top = top_k(skill_posting_counts(postings, skills), [F.desc("postings"), F.asc("skill")], k,
                rank_col="skill_rank")
    top_list = top.agg(F.sort_array(F.collect_list(F.struct("skill_rank", "skill"))).alias("top"))
    flagged = with_scalars(with_sk, top_list).select(
        "id", F.inline(F.transform("top", lambda t: F.struct(
            t["skill"].alias("skill"), t["skill_rank"].cast("int").alias("skill_rank"),
            F.array_contains(F.col("skills"), t["skill"]).alias("has_skill")))))
    if not wide:
        return flagged
    pivoted = flagged.groupBy("id").pivot("skill").agg(F.first("has_skill"))
    return pivoted.select("id", *[F.col(f"`{c}`").alias("has_" + c.replace(" ", "_"))
                                  for c in pivoted.columns if c != "id"])


# --- missing values, duplicates, filters ------------------------------------

_NOT_SPECIFIED_COLUMNS = ("source", "contract_type", "education_level")
_ZERO_MARKERS = ("salary", "count", "length")


def impute_missing(postings: DataFrame) -> DataFrame:
    """Fill NULLs: text with ``Not Specified`` (source, contract, education) or
    ``Unknown``; numbers named for salary, count or length with 0; other
    numbers with their median (rounded down for integers), or 0 without any.
    Dates, timestamps, booleans and the key ``id`` stay as they are; '' stays ''."""
    fields = postings.schema.fields
    numeric = [f for f in fields if isinstance(f.dataType, T.NumericType)]
    median_cols = [f for f in numeric if f.name != "id" and not any(m in f.name for m in _ZERO_MARKERS)]
    out = postings
    if median_cols:
        medians = postings.agg(*[F.median(f.name).alias(f"__median_{f.name}") for f in median_cols])
        out = with_scalars(out, medians)
    exprs = []
    for f in fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            fill = "Not Specified" if f.name in _NOT_SPECIFIED_COLUMNS else "Unknown"
            c = F.coalesce(c, F.lit(fill))
        elif f in median_cols:
            med = F.col(f"__median_{f.name}")
            if isinstance(f.dataType, (T.IntegralType,)):
                med = F.floor(med)
            c = F.coalesce(c, F.coalesce(med, F.lit(0)).cast(f.dataType))
        elif isinstance(f.dataType, T.NumericType) and f.name != "id":
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        exprs.append(c.alias(f.name))
    return out.select(*exprs)


def dedupe_postings(postings: DataFrame, keep: str = "oldest") -> DataFrame:
    """One posting per exact ``(title, company, url)``, NULL equal to NULL.

    ``keep="oldest"``: an undated row if the group has one (greatest id among
    them), else the earliest ``date_posted`` (ties: greatest id).
    ``keep="newest"``: the latest dated row (ties: greatest id).

    Runs as a ``groupBy`` with ``min`` over a struct, which aggregates
    partially on each task, so a group holding many reposts is reduced before
    the shuffle rather than sorted whole inside one window partition.
    """
    cols = postings.columns
    if keep == "oldest":
        order = [F.col("date_posted").isNotNull().alias("k1"), F.col("date_posted").alias("k2"),
                 (-F.col("id")).alias("k3")]
    else:
        order = [F.col("date_posted").isNull().alias("k1"), (-F.unix_date("date_posted")).alias("k2"),
                 (-F.col("id")).alias("k3")]
    best = F.min(F.struct(*order, F.struct(*cols).alias("row"))).alias("best")
    keys = ["title", "company", "url"]
    return (postings.groupBy(*[F.col(k) for k in keys]).agg(best)
            .select("best.row.*"))


def filter_postings(postings: DataFrame, source: str | None = None, sector: str | None = None,
                    location: str | None = None, date_from: dt.date | None = None,
                    date_to: dt.date | None = None, days: int | None = None,
                    as_of: dt.date = AS_OF, sort: bool = True) -> DataFrame:
    """Postings matching every given filter, newest first (NULL dates last, then id).

    ``sector`` and ``location`` are case-insensitive substrings; ``source`` is
    exact; dates are inclusive; ``days`` keeps ``[as_of - days, as_of]``.
    NULL never matches a set filter.
    """
    out = postings
    if source:
        out = out.where(F.col("source") == F.lit(source))
    if sector:
        out = out.where(F.col("sector").ilike(f"%{_escape_like(sector)}%"))
    if location:
        out = out.where(F.col("location").ilike(f"%{_escape_like(location)}%"))
    if date_from:
        out = out.where(F.col("date_posted") >= F.lit(date_from))
    if date_to:
        out = out.where(F.col("date_posted") <= F.lit(date_to))
    if days is not None:
        out = out.where(F.col("date_posted").between(F.date_sub(F.lit(as_of), days), F.lit(as_of)))
    if sort:
        out = out.orderBy(F.desc_nulls_last("date_posted"), F.asc("id"))
    return out


def _escape_like(text: str) -> str:
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


# --- runnable jobs over a folder of tables -----------------------------------

def _active(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    return load_active(spark, base_dir, columns=columns)


def text_variants_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_variants(_active(spark, base_dir, ["id", "description"]))


def clean_text_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_text_fields(_active(spark, base_dir, ["id", "title", "description", "company", "location"]))


def date_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return date_features(_active(spark, base_dir, ["id", "date_posted"]))


def salary_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_features(_active(spark, base_dir, ["id", "salary"]))


def salary_tiers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_tiers(_active(spark, base_dir, ["id", "salary_min"]))


def standardize_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return standardize_fields(_active(spark, base_dir, ["id", "experience", "location"]))


def classify_sector_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify_sector(_active(spark, base_dir, ["id", "description", "title", "sector"]))


def text_and_city_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_and_city_features(_active(spark, base_dir, ["id", "title", "description", "location"]))


def tag_language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_language(_active(spark, base_dir, ["id", "description"]))


def extract_skills_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_skills(_active(spark, base_dir, ["id", "description"]))


def extract_taxonomy_skills_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_taxonomy_skills(_active(spark, base_dir, ["id", "description"]))


def top_skill_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_skill_flags(_active(spark, base_dir, ["id", "description"]))


def impute_missing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return impute_missing(_active(spark, base_dir))


def dedupe_postings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedupe_postings(_active(spark, base_dir))


def filter_postings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return filter_postings(_active(spark, base_dir), source="classified", sector="informatique",
                           location="casa", date_from=dt.date(2026, 1, 1), date_to=dt.date(2026, 6, 30))
