"""Incremental ingest with Structured Streaming.

Scraped records, or fetched pages, arrive as Parquet files under a folder. Each
micro-batch is kept, turned into records and applied to the postings table with the
batch upsert of :mod:`jobscope.operators.ingest`:

- the arriving rows are read with an explicit schema and written, with the new table
  snapshot, rejects and run-log rows, under a fresh ``<state>/batches/<batch_id>-<attempt>/``;
- a snapshot is published only after all of its files are written, by
  appending one row to the ``<state>/manifest`` table;
- a batch id that is already in the manifest is skipped, so a replay after a
  restart (Spark re-delivers the last uncommitted batch) changes nothing;
- the streaming checkpoint under ``<state>/checkpoint`` records which files
  have been consumed, so a restart neither loses nor repeats a run.

Runs count in ascending ``run_id``, however their rows are spread over files. A
snapshot holds all runs up to its last one. Rows of a run that a snapshot already
holds, or of an earlier one, are applied to the newest snapshot before that run, together
with everything that arrived since for this and later runs. Whatever the files hold, the
table, the rejects and the run log so end up as if each run had arrived whole and in order; only files that
come out of order cost more. Rows without a ``run_id`` belong before all runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from jobscope.operators.extract import collected_records
from jobscope.operators.ingest import write_upsert
from jobscope.schemas import SCRAPED_RECORDS, WEB_PAGES
from jobscope.session import new_run_dir
from jobscope.sources.tables import table_path

MANIFEST_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("folder", T.StringType()),
    T.StructField("base_batch", T.LongType()),  # whose snapshot this one continues; NULL: the initial table
    T.StructField("last_run", T.LongType()), T.StructField("last_arrived", T.LongType()), T.StructField("published_at", T.TimestampNTZType()),
])
BEFORE_ALL_RUNS = -(1 << 63)


def _manifest(spark: SparkSession, state_dir: str) -> dict[int, T.Row]:
    """The published batches by id, one small row for each micro-batch so far."""
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{state_dir}/manifest").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []  # no batch published yet
    return {row.batch_id: row for row in rows}


def _line(batches: dict[int, T.Row]) -> list[T.Row]:
    """The batches that the current table consists of, newest first."""
    line, at = [], max(batches, default=None)
    while at is not None:
        line.append(batches[at])
        at = batches[at].base_batch
    return line


def published(spark: SparkSession, state_dir: str, name: str) -> DataFrame | None:
    """``run_log`` or ``rejects`` of the current table; ``None`` before the first batch.

    A run that was applied again, after a stop or because more of it arrived, counts once.
    """
    folders = [row.folder for row in _line(_manifest(spark, state_dir))]
    return spark.read.parquet(*[f"{folder}/{name}" for folder in folders]) if folders else None


def current_table_path(spark: SparkSession, state_dir: str, initial_path: str) -> str:
    """Path of the latest published snapshot, or the initial table."""
    line = _line(_manifest(spark, state_dir))
    return f"{line[0].folder}/table" if line else initial_path


def apply_batch(spark: SparkSession, rows: DataFrame, batch_id: int, state_dir: str, initial_path: str,
                to_records: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Apply one micro-batch and publish the new snapshot.

    ``to_records`` turns arrived rows of whole runs into scraped records; without it they are records.
    """
    batches = _manifest(spark, state_dir)
    if batch_id in batches:
        return
    # a fresh folder per attempt: a retried batch never writes over an earlier attempt's files
    folder = f"{state_dir}/batches/{batch_id}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{folder}/arrived")
    run = F.coalesce("run_id", F.lit(BEFORE_ALL_RUNS))
    first, last = spark.read.schema(rows.schema).parquet(f"{folder}/arrived").agg(F.min(run), F.max(run)).first()
    if first is None:
        return
    line = _line(batches)
    base = next((b for b in line if b.last_run < first), None)
    after = base.last_run if base else None
    arrived = spark.read.schema(rows.schema).parquet(
        f"{folder}/arrived", *[f"{b.folder}/arrived" for b in batches.values() if after is None or b.last_arrived > after])
    if after is not None:
        arrived = arrived.where(run > after)
    jobs = spark.read.parquet(f"{base.folder}/table" if base else initial_path)
    write_upsert(jobs, to_records(arrived) if to_records else arrived, folder)
    if to_records:
        _log_empty_runs(arrived, f"{folder}/run_log")
    last_run = max([last, *[b.last_run for b in line[:1]]])
    publish = spark.createDataFrame([(batch_id, folder, base.batch_id if base else None, last_run, last,
                                      dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], MANIFEST_SCHEMA)
    publish.coalesce(1).write.mode("append").parquet(f"{state_dir}/manifest")


def _log_empty_runs(arrived: DataFrame, log_path: str) -> None:
    """Add runs that gave no record to a batch's run log."""
    logged = arrived.sparkSession.read.parquet(log_path)
    empty = (arrived.where("run_id is not null").groupBy("run_id").agg(
        F.mode("source", True).alias("source"), F.min("fetched_at").alias("start_time"), F.max("fetched_at").alias("end_time"))
        .join(logged.select("run_id"), "run_id", "left_anti"))
    none = [F.lit(0).cast("long").alias(c) for c in ("jobs_scraped", "jobs_new", "jobs_updated", "jobs_rejected")]
    empty.select("*", *none, F.lit("success").alias("status")).write.mode("append").parquet(log_path)


def _start(spark: SparkSession, folder: str, schema: T.StructType, initial_table: str, state_dir: str, available_now: bool,
           max_files_per_trigger: int | None, file_glob: str, to_records: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(folder).writeStream.foreachBatch(
        lambda batch, batch_id: apply_batch(spark, batch, batch_id, state_dir, initial_table, to_records))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_ingest_stream(spark: SparkSession, records_dir: str, initial_table: str, state_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = 1,
                        file_glob: str = "*.parquet") -> StreamingQuery:
    """Start the streaming ingest over the files of ``records_dir`` whose
    names match ``file_glob``; returns the running ``StreamingQuery``."""
    return _start(spark, records_dir, SCRAPED_RECORDS, initial_table, state_dir, available_now, max_files_per_trigger, file_glob)


def start_page_stream(spark: SparkSession, pages_dir: str, initial_table: str, state_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = 1, file_glob: str = "*.parquet") -> StreamingQuery:
    """Like :func:`start_ingest_stream`, over files of fetched pages, whose postings are extracted first."""
    return _start(spark, pages_dir, WEB_PAGES, initial_table, state_dir, available_now, max_files_per_trigger, file_glob,
                  collected_records)


def finished_table(spark: SparkSession, query: StreamingQuery, initial_table: str, state_dir: str) -> DataFrame:
    """Wait until a stream has applied every file there is, then return the postings table."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return spark.read.parquet(current_table_path(spark, state_dir, initial_table))


def _arrivals(spark: SparkSession, base_dir: str, name: str, schema: T.StructType) -> tuple[str, str]:
    """Folder and file names of a stored table, as a stream reads them."""
    path = table_path(base_dir, name)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):  # one file; a stream needs its folder
        return base_dir.rstrip("/"), f"{name}.parquet"
    return path, "*.parquet"


def ingest_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``scraped_records`` into ``jobs`` and return the final table."""
    folder, names = _arrivals(spark, base_dir, "scraped_records", SCRAPED_RECORDS)
    jobs, state = table_path(base_dir, "jobs"), new_run_dir(spark, "ingest_stream")
    # The files of a stored table are parts of it, not arrivals; they are taken together.
    return finished_table(spark, start_ingest_stream(spark, folder, jobs, state, max_files_per_trigger=None, file_glob=names), jobs, state)


def stream_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``web_pages`` into ``jobs`` and return the final table."""
    folder, names = _arrivals(spark, base_dir, "web_pages", WEB_PAGES)
    jobs, state = table_path(base_dir, "jobs"), new_run_dir(spark, "stream_pages")
    return finished_table(spark, start_page_stream(spark, folder, jobs, state, max_files_per_trigger=None, file_glob=names), jobs, state)
