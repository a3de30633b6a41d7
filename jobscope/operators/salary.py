"""Salary statistics of active postings.

Salary is ``salary_avg``: the mean of the bounds parsed from the salary text
(rows without one are left out). Exact medians and quartiles use Spark's
``percentile``, which keeps one counter per distinct salary of a group
(salaries are few distinct round numbers, so a hot group stays small); for
very large groups ``approx_salary_percentiles`` gives rank-bounded answers
in fixed memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators.common import top_k, unpivot_fields, with_scalars
from jobscope.operators.postings import with_salary_avg
from jobscope.sources.tables import load_active


def stated_salaries(postings: DataFrame, keep=()) -> DataFrame:
    """``salary_avg`` of postings that state a salary, with the ``keep`` columns."""
    return (with_salary_avg(postings.select(*keep, "salary"))
            .where(F.col("salary_avg").isNotNull()).select(*keep, "salary_avg"))


def salary_by_group(postings: DataFrame, fields=("experience", "sector", "location")) -> DataFrame:
    """Count, mean and median salary per value of each field."""
    sal = stated_salaries(postings, list(fields))
    long = unpivot_fields(sal, list(fields), keep=["salary_avg"]).where(F.col("value").isNotNull())
    return long.groupBy("field", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("salary_avg").alias("mean_salary"),
        F.median("salary_avg").alias("median_salary"))


def top_paying_groups(postings: DataFrame, field: str = "sector", k: int = 10) -> DataFrame:
    """The ``k`` values of ``field`` with the highest mean salary."""
    sal = stated_salaries(postings, [field]).where(F.col(field).isNotNull())
    per = sal.groupBy(field).agg(F.count(F.lit(1)).alias("n"), F.avg("salary_avg").alias("mean_salary"),
                                 F.median("salary_avg").alias("median_salary"))
    return top_k(per, [F.desc_nulls_last("mean_salary"), F.asc(field)], k).select(
        F.col("rank").cast("int"), field, "mean_salary", "median_salary", "n")


def top_paying_sectors(postings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sectors with the highest mean salary, with median and count."""
    return top_paying_groups(postings, "sector", k)


def salary_box_summary(postings: DataFrame, by: str = "sector", overall: bool = True) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group and, with
    ``overall``, for all salaries (a row with a NULL group).

    Each distinct salary of a group is counted once; quartiles, whiskers and
    outliers all come from those few counted rows.
    """
    sal = stated_salaries(postings, [by]).groupBy(by, "salary_avg").agg(F.count(F.lit(1)).alias("times"))
    tags = [F.struct(F.col(by).alias("key"), F.lit(False).alias("overall"))]
    if overall:
        tags.append(F.struct(F.lit(None).cast("string").alias("key"), F.lit(True).alias("overall")))
    counted = (sal.select("salary_avg", "times", F.inline(F.array(*tags)))
               .where(F.col("overall") | F.col("key").isNotNull())
               .groupBy("overall", "key", "salary_avg").agg(F.sum("times").alias("times")))
    q = counted.groupBy(F.col("overall").alias("q_overall"), F.col("key").alias("q_key")).agg(
        F.sum("times").alias("n"), F.percentile("salary_avg", [0.25, 0.5, 0.75], F.col("times")).alias("q"))
    q = q.select("q_overall", "q_key", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    joined = counted.join(q, (F.col("overall") == F.col("q_overall")) & F.col("key").eqNullSafe(F.col("q_key")))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col("salary_avg")
    return (joined.groupBy("q_overall", "q_key", "n", "q1", "median", "q3", "iqr")
            .agg(F.min(F.when(v >= lo, v)).alias("lower_whisker"),
                 F.max(F.when(v <= hi, v)).alias("upper_whisker"),
                 F.sum(F.when((v < lo) | (v > hi), F.col("times")).otherwise(0)).alias("outliers"))
            .select(F.col("q_key").alias(by), "n", "q1", "median", "q3", "iqr",
                    "lower_whisker", "upper_whisker", "outliers"))


def salary_percentiles_by_location(postings: DataFrame) -> DataFrame:
    """Exact salary quartiles, whiskers and outlier counts of each location."""
    return salary_box_summary(postings, "location", overall=False)


def salary_histogram(postings: DataFrame, bins: int = 20) -> DataFrame:
    """``bins`` equal-width bins from the minimum to the maximum salary; the
    maximum falls in the last bin; empty bins count 0. A constant salary
    gives one bin."""
    sal = stated_salaries(postings)
    rng = sal.agg(F.min("salary_avg").alias("lo"), F.max("salary_avg").alias("hi"),
                  F.count(F.lit(1)).alias("n"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = with_scalars(sal, rng).select(
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("salary_avg") - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
        .alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.where(F.col("n") > 0).select(
        "lo", "hi", F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1)))
                              .otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"))
    grid = grid.select(
        F.col("bin").cast("int").alias("bin"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo"))
        .otherwise(F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi"))
        .when(F.col("bin") == bins, F.col("hi"))
        .otherwise(F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("upper"))
    return (grid.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def approx_salary_percentiles(postings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sector: exact count and approximate percentiles 25/50/75/90/95.

    ``percentile_approx`` keeps a fixed-size sketch per group (relative rank
    error about 1/``accuracy``), so a group holding a third of the table costs
    no more memory than a small one.
    """
    sal = stated_salaries(postings, ["sector"]).where(F.col("sector").isNotNull())
    q = [0.25, 0.5, 0.75, 0.9, 0.95]
    per = sal.groupBy("sector").agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx("salary_avg", q, accuracy).alias("p"))
    return per.select("sector", "n", *[F.col("p")[i].alias(n) for i, n in
                                       enumerate(["p25", "p50", "p75", "p90", "p95"])])


def monthly_salary_trend(postings: DataFrame) -> DataFrame:
    """Mean stated minimum salary per month of ``date_scraped``."""
    return (postings.groupBy(F.trunc(F.to_date("date_scraped"), "month").alias("month"))
            .agg(F.count("salary_min").alias("n"), F.avg("salary_min").alias("mean_salary_min")))


# --- runnable jobs ------------------------------------------------------------

def salary_by_group_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_by_group(load_active(spark, base_dir, columns=["experience", "sector", "location", "salary"]))


def top_paying_sectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_paying_sectors(load_active(spark, base_dir, columns=["sector", "salary"]))


def salary_box_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_box_summary(load_active(spark, base_dir, columns=["sector", "salary"]))


def salary_percentiles_by_location_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_percentiles_by_location(load_active(spark, base_dir, columns=["location", "salary"]))


def salary_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_histogram(load_active(spark, base_dir, columns=["salary"]))


def approx_salary_percentiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_salary_percentiles(load_active(spark, base_dir, columns=["sector", "salary"]))


def monthly_salary_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_salary_trend(load_active(spark, base_dir, columns=["date_scraped", "salary_min"]))
