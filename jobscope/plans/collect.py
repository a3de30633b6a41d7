"""Batch collection: fetched pages to an updated postings table with a run log.

pages -> listing records (per site layout) -> detail fields attached by url
-> numbered within each run -> normalized, fingerprinted -> upserted into a
new snapshot of the postings table, with rejects and one run-log row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators.extract import collected_records
from jobscope.operators.ingest import write_upsert
from jobscope.sources.tables import read_table


def collect_postings(jobs: DataFrame, pages: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Run the whole collection over ``pages`` and write it under ``out_dir``.

    The extracted records are written once (HTML is parsed a single time) and
    the upsert reads them back.
    """
    spark = pages.sparkSession
    collected_records(pages).write.mode("errorifexists").parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    result = write_upsert(jobs, records, f"{out_dir}/upsert")
    result["records"] = records
    return result


def collect_postings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collect the stored pages into the postings table; returns the run log."""
    from jobscope.session import new_run_dir
    result = collect_postings(read_table(spark, base_dir, "jobs"), read_table(spark, base_dir, "web_pages"),
                              new_run_dir(spark, "collect"))
    return result["run_log"]
