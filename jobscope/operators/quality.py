"""Data-quality figures: completeness, duplicates, score and collection alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope import rules
from jobscope.operators.common import pct, top_values, wall_clock, with_scalars
from jobscope.operators.postings import SKILLS_FOUND, found_skills, with_salary_avg
from jobscope.sources.sinks import report_counts
from jobscope.sources.tables import load_active, read_table



def column_completeness(df: DataFrame) -> DataFrame:
    """Per column: Spark type, NULL count, percent missing and complete, and a
    grade (red under 70% complete, amber under 90%, else green).

    One aggregate pass counts the NULLs of every column.
    """
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.col(f"n{i}").alias("null_count")) for i, f in enumerate(fields)])
    long = agg.select("__rows", F.inline(rows))
    missing = pct(F.col("null_count"), F.col("__rows"))
    return long.select("column", "data_type", "null_count", missing.alias("missing_pct"),
                       (F.lit(100.0) - missing).alias("complete_pct")).withColumn(
        "grade", F.when(F.col("complete_pct") < 70, "red").when(F.col("complete_pct") < 90, "amber")
        .when(F.col("complete_pct").isNotNull(), "green"))


def complete_records(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column, and their percent."""
    no_null = F.lit(True)
    for name in df.columns:
        no_null = no_null & F.col(f"`{name}`").isNotNull()
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(no_null).alias("complete_rows"))
    return agg.select("rows", "complete_rows", pct(F.col("complete_rows"), F.col("rows")).alias("complete_pct"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows repeating an earlier row in every column (NULL equal to NULL).

    Grouping on all columns aggregates partially per task, so many copies of
    one row shrink before the shuffle.
    """
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("k"))
    agg = per_row.agg(F.sum("k").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return agg.select(F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                      (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
                      pct(F.coalesce("rows", F.lit(0)) - F.col("distinct_rows"), F.col("rows")).alias("duplicate_pct"))


def quality_score(df: DataFrame) -> DataFrame:
    """(mean completeness + 100 - duplicate percent) / 2, with the count of
    reversed salary ranges reported beside it.

    NULL counts of every column and the reversed ranges come from one
    aggregate pass; duplicates need their own grouping on all columns.
    """
    names = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(names)],
                 F.count_if(F.col("salary_min") > F.col("salary_max")).alias("invalid_salary_ranges"))
    complete = [F.lit(100.0) - pct(F.col(f"n{i}"), F.col("rows")) for i in range(len(names))]
    total = complete[0]
    for c in complete[1:]:
        total = total + c
    scores = agg.select((total / len(names)).alias("completeness"), "invalid_salary_ranges")
    out = with_scalars(scores, duplicate_rows(df).select("duplicate_pct"))
    return out.select("completeness", "duplicate_pct",
                      ((F.col("completeness") + 100.0 - F.col("duplicate_pct")) / 2.0).alias("quality_score"),
                      "invalid_salary_ranges")


def collection_alerts(postings: DataFrame, thresholds=None) -> DataFrame:
    """Four data-collection checks, each with value, threshold and whether it fires."""
    th = dict(rules.ALERT_THRESHOLDS, **(thresholds or {}))
    worst_missing = column_completeness(postings.drop(SKILLS_FOUND)).agg(F.max("missing_pct").alias("missing_values"))
    measured = with_salary_avg(postings.select("salary", found_skills(postings).alias("skills")))
    cover = measured.agg(
        F.count(F.lit(1)).alias("rows"),
        pct(F.count_if(F.col("salary_avg").isNotNull()), F.count(F.lit(1))).alias("salary_coverage"),
        pct(F.count_if(F.size("skills") > 0), F.count(F.lit(1))).alias("skill_coverage"))
    top3 = top_values(postings, "location", 3).agg(F.sum("count").alias("top3"))
    vals = with_scalars(with_scalars(worst_missing, cover), top3).select(
        "missing_values", "salary_coverage", "skill_coverage",
        pct(F.coalesce("top3", F.lit(0)), F.col("rows")).alias("location_concentration"))
    checks = [("missing_values", ">"), ("salary_coverage", "<"), ("skill_coverage", "<"),
              ("location_concentration", ">")]
    rows = []
    for name, op in checks:
        v = F.col(name)
        fired = (v > th[name]) if op == ">" else (v < th[name])
        rows.append(F.struct(F.lit(name).alias("check"), v.alias("value"),
                             F.lit(float(th[name])).alias("threshold"),
                             F.coalesce(fired, F.lit(False)).alias("fired")))
    return vals.select(F.inline(F.array(*rows)))


def purge_inactive(jobs: DataFrame, days: int = 90, as_of: dt.datetime = dt.datetime(2026, 6, 2)) -> DataFrame:
    """Rows kept after deleting inactive postings last updated before midnight
    starting the day ``days`` before ``as_of``. NULL ``updated_at`` is kept."""
    cutoff = dt.datetime.combine((as_of - dt.timedelta(days=days)).date(), dt.time())
    doomed = (~F.col("is_active")) & (F.col("updated_at") < wall_clock(cutoff))
    return jobs.where(~F.coalesce(doomed, F.lit(False)))


def write_purged(jobs: DataFrame, out_dir: str, days: int = 90,
                 as_of: dt.datetime = dt.datetime(2026, 6, 2)) -> tuple[DataFrame, int]:
    """Write the kept rows as a new snapshot under ``out_dir``; return it and the deleted count."""
    spark = jobs.sparkSession
    purge_inactive(jobs, days, as_of).write.mode("errorifexists").parquet(out_dir)
    kept = spark.read.parquet(out_dir)
    counts = jobs.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    kept_n = kept.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    return kept, counts - kept_n


# --- runnable jobs ------------------------------------------------------------

def column_completeness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_completeness(load_active(spark, base_dir))


def complete_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return complete_records(load_active(spark, base_dir))


def duplicate_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_rows(read_table(spark, base_dir, "scraped_records"))


def quality_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_score(load_active(spark, base_dir))


def collection_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return collection_alerts(load_active(spark, base_dir))


def purge_inactive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from jobscope.session import new_run_dir
    kept, deleted = write_purged(read_table(spark, base_dir, "jobs"), new_run_dir(spark, "jobs_purged"))
    report_counts(spark, "purge_inactive", {"deleted": deleted})
    return kept
