"""Exact deduplication of documents by their normalised text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobscope.sources.tables import read_table

WHITE = r"[\x20\x09-\x0D]+"


def normalised(text: str = "text") -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE, " ")


def mark_copies(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: which row of its group of equal texts stays.

    Texts are grouped by a 128-bit hash of the normalised text, and within a
    hash by the text's bytes, so a hash collision never joins different texts.
    Grouping collapses copies before the shuffle, so a group of any size
    reaches a task as a few rows.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Null and empty
    texts are equal. Rows that repeat one ``doc_id`` with equal texts count as
    copies: one of them is kept. A null ``doc_id`` stays only where the whole
    group has none. Other columns are ignored.
    """
    copies = (docs.select("doc_id", normalised().alias("norm"))
              .groupBy(F.md5("norm").alias("hash"), "norm")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select("hash", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size"))
    rows = docs.select("doc_id", normalised().alias("norm")).select(
        "doc_id", F.md5("norm").alias("hash"), F.sha2("norm", 256).alias("text_sha256"))
    marked = rows.join(copies, ["hash", "text_sha256"], "left").select(
        "doc_id", "text_sha256",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))
    repeats = Window.partitionBy("doc_id", "text_sha256").orderBy("doc_id")
    return marked.withColumn("nth", F.row_number().over(repeats)).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one whole row, that of the smallest ``doc_id``, for each distinct normalised text."""
    first = F.struct(F.col("doc_id").isNull(), F.col("doc_id"))
    return (docs.select(normalised().alias("norm"), F.struct("*").alias("row"), first.alias("first"))
            .groupBy(F.md5("norm").alias("hash"), "norm")
            .agg(F.min_by("row", "first").alias("row"))
            .select("row.*"))


def exact_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the copies in the whole documents table."""
    return mark_copies(read_table(spark, folder, "documents"))
