"""Near-duplicate documents by SimHash fingerprints.

Copies share a fingerprint and are collapsed before any comparison. Distinct
fingerprints are dealt to shards so that any two within the allowed distance
meet in at least one: cut into two more sections than bits may differ, two of
their sections agree, that is, have Hamming distance zero. Each shard holds the
fingerprints that agree in one pair of sections, overlaps with the others, and
is searched with a vantage-point tree. Shards return a few links for each
fingerprint, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm.hamming import within
from jobscope.operators.graph import connected_components
from jobscope.session import saved
from jobscope.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SEARCHED_TOGETHER = 100_000  # entries of small shards that one call searches


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes."""
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    of = xxhash.xxh64_intdigest
    if len(starts) <= words:
        return of(joined, HASH_SEED)
    hashes = np.array([of(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[words - 1:])], np.uint64)
    votes = sum(np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=0, bitorder="little")
                .reshape(-1, 8, 8).sum(0, dtype=np.int64) for at in range(0, len(hashes), 65536))
    bits = (2 * votes > len(hashes)).astype(np.uint8)  # by bit and byte
    return int.from_bytes(np.packbits(bits.T.reshape(-1), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, print`` for every row; the fingerprint is a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "print"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, print long")


def shard_keys(column: str, max_bits: int) -> Column:
    """One key for each pair of sections of the fingerprint."""
    parts = max_bits + 2
    edges = [round(64 * i / parts) for i in range(parts + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(masks, 2))]
    return F.array(*[F.struct(F.lit(i).alias("pair"), F.col(column).bitwiseAND(F.lit(m)).alias("value"))
                     for i, m in enumerate(signed)])


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints up to ``max_bits`` apart."""
    entries = prints.select("print", F.explode(shard_keys("print", max_bits)).alias("key"))
    groups = -(-prints.count() * ((max_bits + 2) * (max_bits + 1) // 2) // SEARCHED_TOGETHER) or 1
    entries = entries.select("print", F.xxhash64("key").alias("shard")).withColumn(
        "group", F.pmod("shard", F.lit(groups)))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(rows["shard"].to_numpy(), kind="stable")
        shard = rows["shard"].to_numpy()[order]
        points = rows["print"].to_numpy()[order].view(np.uint64)
        edges = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1], [True]]))
        many = np.flatnonzero(np.diff(edges) > 1)
        found = [link for i in many for link in within(points[edges[i]:edges[i + 1]], max_bits)]
        a, b = (np.concatenate([x[side] for x in found] or [np.zeros(0, np.uint64)]).view(np.int64) for side in (0, 1))
        return pd.DataFrame({"a": a, "b": b})[a != b].drop_duplicates()

    return entries.groupBy("group").applyInPandas(search, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space; a
    text with fewer words than a shingle is one shingle, and one without words,
    or null, has fingerprint zero and is linked like any other. Returns one row
    per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group. Repeated rows stay.
    """
    rows = saved(fingerprints(docs, words), "fingerprints")
    prints = saved(rows.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = connected_components(near_links(prints, max_bits))
    rooted = prints.join(groups, prints["print"] == groups.node, "left").select(
        "print", "least", F.coalesce("component", "print").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = saved(rooted.join(least, "root").select("print", "component_id"), "fingerprint-groups")
    return rows.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its group."""
    first = (near_duplicates(docs, **options).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .select(F.col("doc_id").alias("first_id")).distinct())
    return docs.join(first, docs.doc_id.eqNullSafe(first.first_id), "left_semi")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicates of the whole documents table."""
    return near_duplicates(read_table(spark, folder, "documents"))
