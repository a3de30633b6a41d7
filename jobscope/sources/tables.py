"""Reading the stored tables.

Every table is one Parquet dataset ``<base_dir>/<name>.parquet``. Reads are
lazy: filters and column choices made afterwards reach the Parquet scan
(pushed filters, pruned read schema).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy scan of one stored table."""
    return spark.read.parquet(table_path(base_dir, name))


def active_postings(jobs: DataFrame, source: str | None = None,
                    columns: list[str] | None = None) -> DataFrame:
    """Rows of ``jobs`` with ``is_active`` true, optionally for one site.

    ``source=None`` or ``"All Sources"`` means every site. ``columns`` keeps
    only those columns, so the Parquet scan reads nothing else.
    """
    out = jobs.where(F.col("is_active"))
    if source and source != "All Sources":
        out = out.where(F.col("source") == F.lit(source))
    if columns:
        out = out.select(*columns)
    return out


def load_active(spark: SparkSession, base_dir: str, source: str | None = None,
                columns: list[str] | None = None) -> DataFrame:
    """Active postings read straight from ``<base_dir>/jobs.parquet``."""
    return active_postings(read_table(spark, base_dir, "jobs"), source, columns)


def union_by_name(frames: list[tuple[str, DataFrame | None]], tag: str = "source") -> DataFrame | None:
    """Bag union of tables aligned by column name, each tagged with its name.

    A missing input (``None``) is skipped with a warning.
    """
    out = None
    for name, frame in frames:
        if frame is None:
            log.warning("input %s is unavailable and is skipped", name)
            continue
        tagged = frame.withColumn(tag, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out if out is None else out.select(*[c for c in out.columns if c != tag], tag)


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a Parquet dataset, or return ``None`` (with a warning) if it cannot be read."""
    try:
        frame = spark.read.parquet(path)
        frame.schema  # resolve now so a missing path fails here
        return frame
    except Exception as exc:  # unreadable input is reported and skipped
        log.warning("cannot read %s: %s", path, exc)
        return None


def lit_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])
