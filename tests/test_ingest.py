"""Upsert, run log and streaming ingest on small tables built here."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from jobscope.streaming.ingest import finished_table, start_page_stream

T0 = dt.datetime(2026, 6, 1, 10, 0)


def in_parts(frame, folder, parts):
    """Write a table as separate files, by the numbers in ``parts``."""
    for n, condition in enumerate(parts):
        frame.where(condition).coalesce(1).write.mode("append").parquet(folder)


def test_failed_run_changes_nothing(spark, sf0001, tmp_path):
    jobs_path = os.path.join(sf0001, "jobs.parquet")
    pages = spark.read.parquet(os.path.join(sf0001, "web_pages.parquet")).withColumn("html", F.lit(None).cast("string"))
    in_parts(pages, str(tmp_path / "arrivals"), ["run_id is not null"])
    table = finished_table(spark, start_page_stream(spark, str(tmp_path / "arrivals"), jobs_path, str(tmp_path / "state")),
                           jobs_path, str(tmp_path / "state"))
    assert sorted(map(str, table.collect())) == sorted(map(str, spark.read.parquet(jobs_path).collect()))
