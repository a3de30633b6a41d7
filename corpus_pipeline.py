"""Preparing a training corpus: from raw documents to packed sequences.

Each stage takes the documents that the one before it kept. They are written
as Parquet in between, so a stage never repeats the work of an earlier one, and
a lost executor costs tasks of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from jobscope.llm import exact_dedup, mixing, packing, simhash, toxicity
from jobscope.session import saved
from jobscope.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain, trained on the folder's labels, does not find toxic."""
    return toxicity.drop_flagged(docs, toxicity.toxicity_chain(docs, read_table(spark, folder, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each distinct normalised text."""
    return exact_dedup.drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target proportions, as documents with the words that the mix takes."""
    return mixing.mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near-duplicates", without_near_duplicates),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, folder)
        if number < len(STAGES):
            docs = saved(docs, name.replace(" ", "-"))
    return docs
