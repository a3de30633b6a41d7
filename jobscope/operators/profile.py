"""Descriptive statistics of active postings.

Categorical figures share one shape: the fields are unpivoted into
``(field, value)`` rows, counted with one ``groupBy`` (partial aggregation on
every task, so a value holding a third of the rows costs one partial row per
task), and ranked or summed over the aggregated counts only. Values are taken
exactly as stored: case, spaces and accents matter, '' is a value and NULL is
not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobscope import rules
from jobscope.functions import text as tx
from jobscope.operators.common import (pct, rank_within, top_k, top_values, unpivot_fields,
                                       value_counts, with_scalars, wall_clock)
from jobscope.operators.postings import found_skills, with_salary_avg
from jobscope.sources.tables import load_active

AS_OF = dt.datetime(2026, 6, 2)
CATEGORY_FIELDS = ["source", "sector", "location", "fonction", "experience", "education_level",
                   "contract_type"]


def market_overview(postings: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Rows; distinct companies, sectors, locations; rows scraped since
    midnight seven days before ``as_of``."""
    since = dt.datetime.combine((as_of - dt.timedelta(days=7)).date(), dt.time())
    return postings.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_distinct("company").alias("unique_companies"),
        F.count_distinct("sector").alias("unique_sectors"),
        F.count_distinct("location").alias("unique_locations"),
        F.count_if(F.col("date_scraped") >= wall_clock(since)).alias("recent_jobs"),
    )


def date_coverage(postings: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """First and last posting date, span in days, whole days since the last scrape."""
    agg = postings.agg(F.min("date_posted").alias("first_posted"),
                       F.max("date_posted").alias("last_posted"),
                       F.max("date_scraped").alias("last_scraped"))
    return agg.select(
        "first_posted", "last_posted",
        F.datediff("last_posted", "first_posted").cast("int").alias("span_days"),
        F.floor(F.timestamp_diff("SECOND", F.col("last_scraped"), wall_clock(as_of)) / 86400.0)
        .cast("bigint").alias("days_since_last_scrape"),
    )


def category_distribution(postings: DataFrame, fields=None) -> DataFrame:
    """Count and percent of all rows for every value of each field."""
    counts = value_counts(postings, fields or CATEGORY_FIELDS)
    return (counts.where(F.col("value").isNotNull())
            .select("field", "value", "count", pct(F.col("count"), F.col("field_rows")).alias("percent")))


def category_profile(postings: DataFrame, fields=None, k: int = 5) -> DataFrame:
    """Per field: number of distinct values and the ``k`` most frequent values."""
    counts = value_counts(postings, fields or CATEGORY_FIELDS).where(F.col("value").isNotNull())
    ranked = rank_within(counts, ["field"], [F.desc("count"), F.asc("value")], k)
    return ranked.select("field", F.col("field_values").alias("distinct_values"), F.col("rank").cast("int"), "value", "count")


def category_entropy(postings: DataFrame, fields=None) -> DataFrame:
    """Shannon entropy (natural log) of each field's non-null value counts."""
    counts = value_counts(postings, fields or CATEGORY_FIELDS).where(F.col("value").isNotNull())
    p = F.col("count") / F.col("field_non_null")
    return (counts.groupBy("field").agg((-F.sum(p * F.ln(p))).alias("entropy"))
            .select("field", (F.col("entropy") + F.lit(0.0)).alias("entropy")))


def concentration_ratio(postings: DataFrame, fields=None, k: int = 3) -> DataFrame:
    """Share of each field's non-null rows held by its ``k`` most frequent values."""
    counts = value_counts(postings, fields or CATEGORY_FIELDS + ["company"]).where(F.col("value").isNotNull())
    ranked = rank_within(counts, ["field"], [F.desc("count"), F.asc("value")], k)
    return (ranked.groupBy("field")
            .agg((F.sum("count") / F.first("field_non_null")).alias("top3_share")))


def text_length_histogram(postings: DataFrame, fields=("description", "requirements"), bins: int = 20) -> DataFrame:
    """Per field, ``bins`` equal-width bins from its least to its greatest
    text length in characters, empty bins included.

    A length on an inner bound counts in the bin above it, the greatest in the
    last bin. Bins are found in whole numbers, so no length is misplaced by
    rounding. Texts of one length give one bin; a field without texts gives none.
    """
    lengths = postings.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.length(f).cast("bigint").alias("length")) for f in fields])))
    counts = lengths.where(F.col("length").isNotNull()).groupBy("field", "length").agg(F.count(F.lit(1)).alias("times"))
    ranges = counts.groupBy("field").agg(F.min("length").alias("low"), (F.max("length") - F.min("length")).alias("span"))
    filled = (counts.join(F.broadcast(ranges), "field")
              .withColumn("bin", F.when(F.col("span") == 0, 1).otherwise(
                  F.least(F.expr(f"(length - low) * {bins} div span") + 1, F.lit(bins))).cast("int"))
              .groupBy("field", "bin").agg(F.sum("times").alias("count")))
    grid = ranges.select("*", F.explode(F.sequence(F.lit(1), F.when(F.col("span") == 0, 1).otherwise(bins))).alias("bin"))
    bound = lambda steps: (F.col("low") * bins + F.col("span") * steps) / F.lit(float(bins))
    return (grid.join(filled, ["field", "bin"], "left")
            .select("field", "bin", bound(F.col("bin") - 1).alias("lower"), bound(F.col("bin")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def numeric_measures(postings: DataFrame) -> DataFrame:
    """Postings with ``salary_avg`` and ``skills_count`` added."""
    with_avg = with_salary_avg(postings)
    return with_avg.withColumn("skills_count", F.size(found_skills(postings)))


def numeric_profile(postings: DataFrame, fields=("salary_avg", "view_count", "likes", "skills_count")) -> DataFrame:
    """Count, mean, median, sample deviation, range, population skewness and
    excess kurtosis, and linear percentiles 25/75/90/95 of each measure."""
    measures = numeric_measures(postings)
    long = measures.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("v")) for f in fields])))
    stats = long.where(F.col("v").isNotNull()).groupBy("field").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.median("v").alias("median"),
        F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.skewness("v").alias("skewness"), F.kurtosis("v").alias("kurtosis"),
        F.percentile("v", [0.25, 0.75, 0.9, 0.95]).alias("pcts"))
    return stats.select("field", "n", "mean", "median", "stddev", "min", "max",
                        F.when(F.col("stddev") > 0, F.col("skewness")).alias("skewness"),
                        F.when(F.col("stddev") > 0, F.col("kurtosis")).alias("kurtosis"),
                        *[F.col("pcts")[i].alias(n) for i, n in enumerate(["p25", "p75", "p90", "p95"])])


CORRELATION_MEASURES = ["salary_min", "salary_max", "view_count", "likes", "description_length"]


def correlation_matrix(postings: DataFrame, measures=None) -> DataFrame:
    """Pearson r for every ordered pair of measures, each pair on the rows
    where both are present; NULL for fewer than two rows or a constant side.

    One aggregate pass computes all pairs (pair-masked co-moments).
    """
    measures = measures or CORRELATION_MEASURES
    base = postings.withColumn("description_length", F.length("description").cast("double"))
    aggs = []
    pairs = [(i, j) for i in range(len(measures)) for j in range(i, len(measures))]
    for i, j in pairs:
        x, y = F.col(measures[i]).cast("double"), F.col(measures[j]).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xm, ym = F.when(both, x), F.when(both, y)
        aggs += [F.count_if(both).alias(f"n_{i}_{j}"),
                 F.try_divide(F.covar_samp(xm, ym), F.stddev_samp(xm) * F.stddev_samp(ym)).alias(f"r_{i}_{j}")]
    agg = base.agg(*aggs)
    rows = []
    for i in range(len(measures)):
        for j in range(len(measures)):
            a, b = min(i, j), max(i, j)
            r = F.col(f"r_{a}_{b}")
            bounded = F.lit(1.0) if i == j else F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))
            r = F.when(r.isNotNull(), bounded)  # greatest and least pass over NULL
            rows.append(F.struct(F.lit(measures[i]).alias("x"), F.lit(measures[j]).alias("y"),
                                 F.col(f"n_{a}_{b}").cast("bigint").alias("n"), r.alias("r")))
    return agg.select(F.inline(F.array(*rows)))


def strong_correlations(postings: DataFrame, measures=None, threshold: float = 0.5,
                        strong: float = 0.7) -> DataFrame:
    """Upper-triangle pairs with ``abs(r) > threshold``, graded, strongest flagged."""
    measures = measures or CORRELATION_MEASURES
    order = {m: i for i, m in enumerate(measures)}
    order_map = F.create_map(*[x for m, i in order.items() for x in (F.lit(m), F.lit(i))])
    cm = correlation_matrix(postings, measures)
    up = (cm.withColumn("xi", order_map[F.col("x")]).withColumn("yi", order_map[F.col("y")])
          .where((F.col("xi") < F.col("yi")) & (F.abs("r") > threshold)))
    w = Window.orderBy(F.desc(F.abs("r")), "xi", "yi")
    return up.select("x", "y", "r",
                     F.when(F.abs("r") > strong, "strong").otherwise("moderate").alias("strength"),
                     (F.row_number().over(w) == 1).alias("is_strongest"))


def top_categories(postings: DataFrame, limits=None) -> DataFrame:
    """Most frequent values of each field, ranked (count desc, value asc)."""
    limits = limits or {"location": 15, "sector": 15, "fonction": 15, "company": 20}
    counts = value_counts(postings, list(limits)).where(F.col("value").isNotNull())
    limit_map = F.create_map(*[x for f, k in limits.items() for x in (F.lit(f), F.lit(k))])
    ranked = rank_within(counts, ["field"], [F.desc("count"), F.asc("value")], max(limits.values()))
    return (ranked.where(F.col("rank") <= limit_map[F.col("field")])
            .select("field", F.col("rank").cast("int"), "value", "count"))


def role_competitiveness(postings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rarest functions (most competitive) and the ``k`` commonest."""
    counts = (postings.where(F.col("fonction").isNotNull()).groupBy("fonction")
              .agg(F.count(F.lit(1)).alias("count")))
    rare = top_k(counts, [F.asc("count"), F.asc("fonction")], k).withColumn("list", F.lit("most_competitive"))
    common = top_k(counts, [F.desc("count"), F.asc("fonction")], k).withColumn("list", F.lit("least_competitive"))
    return rare.unionByName(common).select("list", F.col("rank").cast("int"), "fonction", "count")


def competition_level(postings: DataFrame, k: int = 10) -> DataFrame:
    """Share of all rows held by the ``k`` most frequent companies, graded."""
    top = top_values(postings, "company", k).agg(F.sum("count").alias("top_rows"))
    total = postings.agg(F.count(F.lit(1)).alias("rows"))
    share = with_scalars(top, total).select(
        F.try_divide(F.coalesce(F.col("top_rows"), F.lit(0)).cast("double"), F.col("rows")).alias("company_concentration"))
    return share.select("company_concentration",
                        F.when(F.col("company_concentration") > 0.5, "high")
                        .when(F.col("company_concentration") > 0.3, "medium").otherwise("low")
                        .alias("market_concentration"))


def market_maturity(postings: DataFrame) -> DataFrame:
    """Sector and function diversity per row, mean skills per posting, graded."""
    agg = postings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sector").alias("sectors"),
        F.count_distinct("fonction").alias("functions"),
        F.avg(F.size(found_skills(postings))).alias("average_skills_per_job"))
    return agg.select(
        F.try_divide(F.col("sectors").cast("double"), F.col("rows")).alias("sector_diversity"),
        F.try_divide(F.col("functions").cast("double"), F.col("rows")).alias("function_diversity"),
        "average_skills_per_job",
        F.when(F.col("average_skills_per_job") > 5, "high")
        .when(F.col("average_skills_per_job") > 3, "medium").otherwise("low").alias("skill_complexity"))


def text_statistics(postings: DataFrame, fields=("description", "requirements")) -> DataFrame:
    """Length and word figures per text field; NULL skipped, '' counts as 0."""
    long = postings.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("t")) for f in fields])))
    long = long.select("field", F.length("t").alias("len"),
                       F.when(F.col("t").isNotNull(), tx.word_count("t")).alias("words"))
    return long.groupBy("field").agg(
        F.count("len").alias("non_null"), F.avg("len").alias("mean_length"),
        F.min("len").cast("bigint").alias("min_length"), F.max("len").cast("bigint").alias("max_length"),
        F.sum("words").cast("bigint").alias("total_words"), F.avg("words").alias("mean_words"),
        F.count_if(F.col("len") == 0).alias("empty"))


def term_frequencies(postings: DataFrame, k: int = 100, stop_words=None, col: str = "description") -> DataFrame:
    """The ``k`` most frequent words (runs of 2+ word characters, not all
    digits, stop words excluded), ranked by count then word."""
    stop = F.array(*[F.lit(w) for w in (stop_words or rules.TERM_STOP_WORDS)])
    words = postings.select(F.explode(F.regexp_extract_all(
        F.lower(F.coalesce(F.col(col), F.lit(""))), F.lit(r"([\p{L}\p{N}_]{2,})"), 1)).alias("word"))
    words = words.where(~F.col("word").rlike(r"^\p{Nd}+$") & ~F.array_contains(stop, F.col("word")))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, [F.desc("count"), F.asc("word")], k).select(F.col("rank").cast("int"), "word", "count")


def location_profile(postings: DataFrame) -> DataFrame:
    """Per location: postings, mean stated minimum salary, modal sector
    (smallest value on a tie)."""
    return (postings.where(F.col("location").isNotNull()).groupBy("location")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.avg("salary_min").alias("mean_salary_min"),
                 F.mode("sector", True).alias("top_sector")))


def major_city_profile(postings: DataFrame, cities=None, k: int = 5) -> DataFrame:
    """For each major city found in the location text (case ignored): rows,
    percent of all rows, mean salary and the ``k`` leading sectors.

    A row can belong to several cities: the city list is a literal array
    filtered per row and exploded, so no join is needed.
    """
    cities = cities or rules.MAJOR_CITIES
    arr = F.array(*[F.lit(c) for c in cities])
    base = with_salary_avg(postings.select("location", "sector", "salary"))
    loc = F.lower(F.col("location"))
    matched = base.select("sector", "salary_avg",
                          F.explode(F.filter(arr, lambda c: F.coalesce(loc.contains(F.lower(c)), F.lit(False)))).alias("city"))
    totals = postings.agg(F.count(F.lit(1)).alias("all_rows"))
    per_city = matched.groupBy("city").agg(F.count(F.lit(1)).alias("job_count"),
                                           F.avg("salary_avg").alias("avg_salary"))
    sector_counts = matched.where(F.col("sector").isNotNull()).groupBy("city", "sector").agg(F.count(F.lit(1)).alias("n"))
    top = (rank_within(sector_counts, ["city"], [F.desc("n"), F.asc("sector")], k)
           .groupBy("city").agg(F.sort_array(F.collect_list(F.struct("rank", "sector"))).alias("ranked")))
    out = per_city.join(top, "city", "left")
    return with_scalars(out, totals).select(
        "city", "job_count", pct(F.col("job_count"), F.col("all_rows")).alias("percent"), "avg_salary",
        F.coalesce(F.transform("ranked", lambda r: r["sector"]), F.array().cast("array<string>")).alias("top_sectors"))


def sector_location_crosstab(postings: DataFrame, n_sectors: int = 10, n_locations: int = 8) -> DataFrame:
    """Zero-filled counts for the top sectors by the top locations.

    The two top lists are bounded (10 and 8 rows), so the grid of pairs is
    built from them alone and the counts are joined onto it.
    """
    top_s = top_values(postings, "sector", n_sectors).select("sector")
    top_l = top_values(postings, "location", n_locations).agg(F.collect_list("location").alias("locs"))
    grid = with_scalars(top_s, top_l).select("sector", F.explode("locs").alias("location"))
    counts = (postings.where(F.col("sector").isNotNull() & F.col("location").isNotNull())
              .groupBy("sector", "location").agg(F.count(F.lit(1)).alias("count")))
    return (grid.join(counts, ["sector", "location"], "left")
            .select("sector", "location", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


# --- runnable jobs ------------------------------------------------------------

def _active(spark, base_dir, columns=None):
    return load_active(spark, base_dir, columns=columns)


def market_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_overview(_active(spark, base_dir, ["company", "sector", "location", "date_scraped"]))


def date_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return date_coverage(_active(spark, base_dir, ["date_posted", "date_scraped"]))


def text_length_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_length_histogram(load_active(spark, base_dir, columns=["description", "requirements"]))


def category_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_distribution(_active(spark, base_dir, CATEGORY_FIELDS))


def category_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_profile(_active(spark, base_dir, CATEGORY_FIELDS))


def category_entropy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_entropy(_active(spark, base_dir, CATEGORY_FIELDS))


def concentration_ratio_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return concentration_ratio(_active(spark, base_dir, CATEGORY_FIELDS + ["company"]))


def numeric_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric_profile(_active(spark, base_dir, ["salary", "view_count", "likes", "description"]))


def correlation_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation_matrix(_active(spark, base_dir, CORRELATION_MEASURES[:-1] + ["description"]))


def strong_correlations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return strong_correlations(_active(spark, base_dir, CORRELATION_MEASURES[:-1] + ["description"]))


def top_categories_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_categories(_active(spark, base_dir, ["location", "sector", "fonction", "company"]))


def role_competitiveness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return role_competitiveness(_active(spark, base_dir, ["fonction"]))


def competition_level_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return competition_level(_active(spark, base_dir, ["company"]))


def market_maturity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_maturity(_active(spark, base_dir, ["sector", "fonction", "description"]))


def text_statistics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return text_statistics(_active(spark, base_dir, ["description", "requirements"]))


def term_frequencies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return term_frequencies(_active(spark, base_dir, ["description"]))


def location_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return location_profile(_active(spark, base_dir, ["location", "salary_min", "sector"]))


def major_city_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return major_city_profile(_active(spark, base_dir, ["location", "sector", "salary"]))


def sector_location_crosstab_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sector_location_crosstab(_active(spark, base_dir, ["sector", "location"]))
