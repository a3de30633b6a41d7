"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot_fields(df: DataFrame, fields: list[str], key: str = "field",
                   value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Long form ``(keep..., field, value)`` of string columns, NULLs kept.

    One narrow projection plus ``explode``: no shuffle, and the following
    ``groupBy`` aggregates partially before its shuffle, so hot values cost
    one partial row per task.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias(key), F.col(f).cast("string").alias(value))
                      for f in fields])
    keep = keep or []
    return df.select(*keep, F.inline(pairs))


def value_counts(df: DataFrame, fields: list[str]) -> DataFrame:
    """``(field, value, count)`` for every field and value, NULL values included,
    plus ``field_rows`` (all rows), ``field_non_null`` and ``field_values``
    (distinct non-null values) per field.

    The totals have one row per field, so they are broadcast; the values of a
    field never meet in one task.
    """
    counts = unpivot_fields(df, fields).groupBy("field", "value").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("field").agg(
        F.sum("count").alias("field_rows"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("count")).otherwise(0)).alias("field_non_null"),
        F.count("value").alias("field_values"))
    return counts.join(F.broadcast(totals), "field")


def rank_within(df: DataFrame, partition: list[str], order: list[Column], k: int | None,
                rank_col: str = "rank") -> DataFrame:
    """Row number within each partition by ``order``, keeping ranks up to ``k``.

    Applied to aggregated rows only; Spark turns the rank filter into a
    per-task group limit before the shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(rank_col) <= k)
    return out


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row side has a fixed size, so it is broadcast; the join key is a
    constant.
    """
    return (df.withColumn("__one", F.lit(1))
            .join(F.broadcast(scalars.withColumn("__one", F.lit(1))), "__one")
            .drop("__one"))


def top_values(df: DataFrame, col: str, k: int, count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent non-null values of ``col`` with counts and rank
    (count descending, value ascending)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return top_k(counts, [F.desc(count_name), F.asc(col)], k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank from 1.

    ``orderBy().limit()`` runs as a distributed top-k (each task keeps ``k``
    rows); only those ``k`` rows are numbered.
    """
    return df.orderBy(*order).limit(k).withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def wall_clock(moment: dt.datetime) -> Column:
    """A timestamp without zone. (A plain datetime literal shifts with the machine's time zone.)"""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def pct(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double") * 100.0, den.cast("double"))
