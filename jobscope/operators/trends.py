"""Time trends of active postings.

Every trend first aggregates postings to counts per period (and group), then
applies windows to those counts only. Period keys are ``date_trunc`` /
``trunc`` values; days without postings are not filled in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobscope.operators.common import pct, rank_within, top_k, top_values, wall_clock, with_scalars
from jobscope.operators.postings import sector_label
from jobscope.sources.tables import load_active

AS_OF = dt.datetime(2026, 6, 2)


def daily_postings(postings: DataFrame, date_col: str = "date_posted") -> DataFrame:
    """Count per observed posting date."""
    return (postings.where(F.col(date_col).isNotNull())
            .groupBy(F.to_date(date_col).alias("date")).agg(F.count(F.lit(1)).alias("count")))


def posting_frequency(postings: DataFrame) -> DataFrame:
    """Mean, sample deviation and range of daily counts; busiest and quietest
    date (earliest on a tie). No dated rows gives NULLs with ``days`` 0."""
    daily = daily_postings(postings)
    return daily.agg(
        F.count(F.lit(1)).alias("days"), F.avg("count").alias("mean_daily"),
        F.stddev_samp("count").alias("stddev_daily"),
        F.min("count").alias("min_daily"), F.max("count").alias("max_daily"),
        F.min_by("date", F.struct(-F.col("count"), F.col("date"))).alias("busiest_date"),
        F.min_by("date", F.struct(F.col("count"), F.col("date"))).alias("quietest_date"))


def seasonality(postings: DataFrame) -> DataFrame:
    """Counts by weekday (0 Monday) and month of year, peak and trough marked
    (lowest period on a tie)."""
    dated = postings.where(F.col("date_posted").isNotNull())
    long = dated.select(F.inline(F.array(
        F.struct(F.lit("weekday").alias("kind"), F.weekday("date_posted").cast("int").alias("period")),
        F.struct(F.lit("month").alias("kind"), F.month("date_posted").cast("int").alias("period")))))
    counts = long.groupBy("kind", "period").agg(F.count(F.lit(1)).alias("count"))
    w_peak = Window.partitionBy("kind").orderBy(F.desc("count"), F.asc("period"))
    w_trough = Window.partitionBy("kind").orderBy(F.asc("count"), F.asc("period"))
    return counts.select("kind", "period", "count",
                         (F.row_number().over(w_peak) == 1).alias("is_peak"),
                         (F.row_number().over(w_trough) == 1).alias("is_trough"))


def weekend_vs_weekday(postings: DataFrame) -> DataFrame:
    """Mean of the Saturday and Sunday totals against the mean of the five
    weekday totals (an absent weekday counts 0)."""
    wd = F.weekday("date_posted")
    dated = postings.where(F.col("date_posted").isNotNull())
    return dated.agg((F.count_if(wd >= 5) / 2.0).alias("weekend_avg"),
                     (F.count_if(wd < 5) / 5.0).alias("weekday_avg"))


def sector_time_series(postings: DataFrame, n_week_sectors: int = 5) -> DataFrame:
    """Counts per month and sector; per Monday-start week for the largest sectors."""
    rows = postings.where(F.col("date_posted").isNotNull() & F.col("sector").isNotNull())
    monthly = (rows.groupBy(F.trunc("date_posted", "month").alias("period_start"), "sector")
               .agg(F.count(F.lit(1)).alias("count")).withColumn("grain", F.lit("month")))
    top = top_values(postings.where(F.col("date_posted").isNotNull()), "sector", n_week_sectors).select("sector")
    weekly = (rows.join(F.broadcast(top), "sector", "left_semi")
              .groupBy(F.trunc("date_posted", "week").alias("period_start"), "sector")
              .agg(F.count(F.lit(1)).alias("count")).withColumn("grain", F.lit("week")))
    return monthly.unionByName(weekly).select("grain", "period_start", "sector", "count")


def emerging_functions(postings: DataFrame, k: int = 10) -> DataFrame:
    """Functions with the highest growth ratio against their previous observed
    month, in the latest month over all rows."""
    rows = postings.where(F.col("date_posted").isNotNull() & F.col("fonction").isNotNull())
    monthly = (rows.groupBy("fonction", F.trunc("date_posted", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("count")))
    prev = F.lag("count").over(Window.partitionBy("fonction").orderBy("month"))
    grown = monthly.withColumn("growth", F.col("count") / prev - 1.0)
    latest = monthly.agg(F.max("month").alias("latest"))
    current = with_scalars(grown, latest).where(F.col("month") == F.col("latest"))
    return top_k(current, [F.desc_nulls_last("growth"), F.asc("fonction")], k).select(
        F.col("rank").cast("int"), "month", "fonction", "count", "growth")


def sector_growth(postings: DataFrame, k: int = 5) -> DataFrame:
    """Percent change of each classified sector's monthly scrape count from
    its first to its last observed month (two months or more), with the ``k``
    top (emerging) and bottom (declining) ranks."""
    rows = postings.select(sector_label().alias("sector"),
                           F.trunc(F.to_date("date_scraped"), "month").alias("month"))
    monthly = rows.groupBy("sector", "month").agg(F.count(F.lit(1)).alias("n"))
    per = monthly.groupBy("sector").agg(
        F.count(F.lit(1)).alias("months"), F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.min_by("n", "month").alias("first_n"), F.max_by("n", "month").alias("last_n"))
    per = per.where(F.col("months") >= 2).withColumn(
        "growth_pct", 100.0 * (F.col("last_n") - F.col("first_n")) / F.col("first_n"))
    up = Window.orderBy(F.desc("growth_pct"), F.asc("sector"))
    down = Window.orderBy(F.asc("growth_pct"), F.asc("sector"))
    ranked = per.withColumn("e", F.row_number().over(up)).withColumn("d", F.row_number().over(down))
    return ranked.select("sector", "first_month", "last_month", "growth_pct",
                         F.when(F.col("e") <= k, F.col("e")).cast("int").alias("emerging_rank"),
                         F.when(F.col("d") <= k, F.col("d")).cast("int").alias("declining_rank"))


def weekly_sector_growth(postings: DataFrame, as_of: dt.datetime = AS_OF, k: int = 10,
                         min_rows: int = 10) -> DataFrame:
    """For the ``k`` largest sectors with more than ``min_rows`` rows: percent
    change of postings in the last seven days over the seven before."""
    top = top_values(postings, "sector", k).where(F.col("count") > min_rows).select("sector")
    rows = postings.join(F.broadcast(top), "sector", "left_semi")
    d = F.col("date_posted").cast("timestamp_ntz")
    t7 = wall_clock(as_of - dt.timedelta(days=7))
    t14 = wall_clock(as_of - dt.timedelta(days=14))
    counts = rows.groupBy("sector").agg(F.count_if(d >= t7).alias("recent"),
                                        F.count_if((d >= t14) & (d < t7)).alias("previous"))
    return (counts.where(F.col("previous") > 0)
            .select("sector", "recent", "previous",
                    (100.0 * (F.col("recent") - F.col("previous")) / F.col("previous")).alias("growth_pct")))


def sector_share_lift(postings: DataFrame, days: int = 30, min_lift: float = 0.2) -> DataFrame:
    """Sectors whose share of recent postings (the last ``days`` before the
    latest posting date) exceeds their overall share by more than ``min_lift``."""
    latest = postings.agg(F.max("date_posted").alias("latest"))
    rows = with_scalars(postings.select("sector", "date_posted"), latest)
    recent = F.col("date_posted") >= F.date_sub("latest", days)
    counts = (rows.where(F.col("sector").isNotNull()).groupBy("sector")
              .agg(F.count(F.lit(1)).alias("overall"), F.count_if(recent).alias("recent")))
    totals = counts.agg(F.sum("overall").alias("all_overall"), F.sum("recent").alias("all_recent"))
    shares = with_scalars(counts.where(F.col("recent") > 0), totals).select(
        "sector", (F.col("recent") / F.col("all_recent")).alias("recent_share"),
        (F.col("overall") / F.col("all_overall")).alias("overall_share"))
    lift = (F.col("recent_share") - F.col("overall_share")) / F.col("overall_share")
    return shares.withColumn("lift", lift).where(F.col("lift") > min_lift)


def trend_direction(postings: DataFrame, n: int = 7) -> DataFrame:
    """``increasing`` when the mean count of the last ``n`` observed days
    exceeds that of the first ``n``; otherwise (ties, few days) ``decreasing``."""
    daily = daily_postings(postings)
    # Window over the (small) daily counts; one row per observed day.
    w_first = Window.orderBy(F.asc("date"))
    w_last = Window.orderBy(F.desc("date"))
    ranked = daily.withColumn("a", F.row_number().over(w_first)).withColumn("b", F.row_number().over(w_last))
    means = ranked.agg(F.count(F.lit(1)).alias("days"),
                       F.avg(F.when(F.col("a") <= n, F.col("count"))).alias("first_mean"),
                       F.avg(F.when(F.col("b") <= n, F.col("count"))).alias("last_mean"))
    return means.select("first_mean", "last_mean",
                        F.when((F.col("days") > n) & (F.col("last_mean") > F.col("first_mean")), "increasing")
                        .otherwise("decreasing").alias("direction"))


def market_trends_table(postings: DataFrame) -> DataFrame:
    """Count, mean salary and growth per posting date, sector and location.

    Growth is the percent change from the same sector and location's latest
    earlier observed date; the window runs over the aggregated rows.
    """
    rows = postings.where(F.col("date_posted").isNotNull() & F.col("sector").isNotNull()
                          & F.col("location").isNotNull())
    both = F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()
    agg = rows.groupBy(F.col("date_posted").alias("date"), "sector", "location").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.avg(F.when(both, (F.col("salary_min") + F.col("salary_max")) / 2.0)).alias("avg_salary"))
    prev = F.lag("job_count").over(Window.partitionBy("sector", "location").orderBy("date"))
    return agg.withColumn("growth_rate", 100.0 * (F.col("job_count") - prev) / prev)


def write_market_trends(postings: DataFrame, out_dir: str) -> DataFrame:
    """Write the trends table under ``out_dir`` and read it back."""
    market_trends_table(postings).write.mode("errorifexists").parquet(f"{out_dir}/market_trends")
    return postings.sparkSession.read.parquet(f"{out_dir}/market_trends")


# --- runnable jobs ------------------------------------------------------------

def _active(spark, base_dir, columns=None):
    return load_active(spark, base_dir, columns=columns)


def daily_postings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_postings(_active(spark, base_dir, ["date_posted"]))


def posting_frequency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return posting_frequency(_active(spark, base_dir, ["date_posted"]))


def seasonality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality(_active(spark, base_dir, ["date_posted"]))


def weekend_vs_weekday_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekend_vs_weekday(_active(spark, base_dir, ["date_posted"]))


def sector_time_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sector_time_series(_active(spark, base_dir, ["date_posted", "sector"]))


def monthly_salary_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from jobscope.operators.salary import monthly_salary_trend
    return monthly_salary_trend(_active(spark, base_dir, ["date_scraped", "salary_min"]))


def emerging_functions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return emerging_functions(_active(spark, base_dir, ["date_posted", "fonction"]))


def sector_growth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sector_growth(_active(spark, base_dir, ["description", "title", "sector", "date_scraped"]))


def weekly_sector_growth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_sector_growth(_active(spark, base_dir, ["sector", "date_posted"]))


def sector_share_lift_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sector_share_lift(_active(spark, base_dir, ["sector", "date_posted"]))


def trend_direction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend_direction(_active(spark, base_dir, ["date_posted"]))


def market_trends_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from jobscope.session import new_run_dir
    return write_market_trends(_active(spark, base_dir, ["date_posted", "sector", "location", "salary_min", "salary_max"]),
                               new_run_dir(spark, "market_trends"))
