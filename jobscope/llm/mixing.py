"""Mixing document sources to target weights, in blocks of words.

Each source is laid out as one stream of words and cut into blocks of fixed
length. The mix is a sequence of slots, dealt to output shards in runs. A
pseudorandom permutation of all slots decides which source fills a slot, so
the source counts of a shard are a multinomial draw, conditioned on every
source getting its exact number of slots over the whole mix. A second
permutation for each source maps its slots to its blocks; a source that is
used more than once goes through all its blocks before it repeats one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobscope.session import saved
from jobscope.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_GAP = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"

WEIGHTS = (5.0, 2.0, 1.0)   # of the sources in order, repeating
SHARE = 1.5                 # size of the mix as a share of all words
MOST_PASSES = 2.0           # times that a source may be used
BLOCK_WORDS = 128
SHARD_SLOTS = 8192          # blocks in one output shard
ROUNDS = 16                 # of the pseudorandom permutations


def permuted(index: Column, n: Column, *seed: Column) -> Column:
    """Where a pseudorandom permutation of 0..n-1 puts ``index``.

    A swap-or-not shuffle: each round pairs the numbers up around a hashed
    pivot and swaps the two of a pair, or not, by a hashed bit. It is a
    permutation for every ``n`` and needs no other row.
    """
    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *seed), n) - x, n)
        flip = F.xxhash64(F.greatest(x, partner), turn, *seed).bitwiseAND(F.lit(1)) == 1
        return F.when(flip, partner).otherwise(x)

    return F.aggregate(F.array(*[F.lit(turn) for turn in range(ROUNDS)]), index, swap)


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most_passes: float = MOST_PASSES) -> DataFrame:
    """One row per source: its number, size and target in words.

    Sources are numbered by code point, null last. They split ``share`` times
    all words by weight. A target stops at ``most_passes`` times its source's
    size and the rest goes to the others by weight, until none is above: with
    the sources in order of limit to weight, those up to some point get their
    limit, and all later ones get one common amount for each unit of weight.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    numbered = (total.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
                .withColumn("weight", weight)
                .withColumn("most", F.lit(float(most_passes)) * F.col("source_size")))
    tight = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    left_over = (F.lit(float(share)) * F.sum("source_size").over(everything)
                 - F.sum("most").over(tight.rowsBetween(Window.unboundedPreceding, -1)))
    first = F.lit(float(share)) * F.sum("source_size").over(everything)
    unit = F.coalesce(left_over, first) / F.sum("weight").over(tight.rowsBetween(0, Window.unboundedFollowing))
    free = F.when(F.col("most") > F.col("unit") * F.col("weight"), F.col("unit"))
    return (numbered.withColumn("unit", unit).withColumn("free", F.max(free).over(everything))
            .select("source", "source_no", "source_size",
                    F.least("most", F.coalesce(F.col("free") * F.col("weight"), F.col("most"))).alias("target")))


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, text_hash, size`` of each document; null text has no words."""
    return docs.select("doc_id", F.col("source").cast("string").alias("source"),
                       F.xxhash64("text").alias("text_hash"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def in_streams(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Give each document its place in its source's stream of words.

    The running total over a source is taken in two steps, within and over
    about as many chunks as a chunk has rows, so that no task sees a whole source.
    """
    chunks = math.isqrt(sizes.count()) + 1
    placed = sizes.join(sources, sizes.source.eqNullSafe(sources.source)).select(
        "doc_id", "text_hash", "size", sources.source_no, "source_size", "target", "blocks",
        F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"))
    inner = Window.partitionBy("source_no", "chunk").orderBy("doc_id", "size", "text_hash")
    placed = (placed.withColumn("nth", F.row_number().over(inner))
              .withColumn("upto", F.sum("size").over(inner.rowsBetween(Window.unboundedPreceding, 0))))
    outer = Window.partitionBy("source_no").orderBy("chunk")
    before = (sizes.join(sources, sizes.source.eqNullSafe(sources.source))
              .groupBy("source_no", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"))
              .agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(outer.rowsBetween(Window.unboundedPreceding, 0))
                          - F.col("words")).drop("words"))
    return placed.join(before, ["source_no", "chunk"]).withColumn(
        "start", F.col("before") + F.col("upto") - F.col("size")).drop("before", "upto")


def mix_slots(spark: SparkSession, sources: DataFrame, seed: int = 0) -> DataFrame:
    """The mix: ``shard, slot, source_no, block`` for every slot, in pseudorandom order."""
    run = 4096  # slots that are matched with their sources together
    ends = sources.where("slots > 0").withColumn("end", F.sum("slots").over(
        Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)))
    spans = ends.select("source_no", "blocks", (F.col("end") - F.col("slots")).alias("first"), "end")
    total = spans.agg(F.max("end")).first()[0] or 0
    spans = spans.withColumn("run", F.explode(F.sequence(F.floor(F.col("first") / run),
                                                         F.floor((F.col("end") - 1) / run))))
    slots = (spark.range(total).withColumnRenamed("id", "slot")
             .withColumn("drawn", permuted(F.col("slot"), F.lit(total), F.lit(seed)))
             .withColumn("run", F.floor(F.col("drawn") / run)))
    nth = F.col("drawn") - F.col("first")
    return slots.join(spans, "run").where("drawn >= first and drawn < end").select(
        F.floor(F.col("slot") / SHARD_SLOTS).alias("shard"), "slot", "source_no",
        permuted(F.pmod(nth, F.col("blocks")), F.col("blocks"), F.lit(seed), F.col("source_no")).alias("block"))


def mixed_pieces(docs: DataFrame, seed: int = 0, block_words: int = BLOCK_WORDS, **weighing) -> DataFrame:
    """The words of every document by block, with the times that the mix uses the block.

    One row per document and block that it reaches into; a document without
    words has one row with no words.
    """
    spark = docs.sparkSession
    sizes = saved(word_sizes(docs), "word-sizes")
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.coalesce(F.round(F.col("target") * blocks / F.col("source_size")), F.lit(0)).cast("long")
    sources = saved(source_targets(sizes, **weighing).withColumn("blocks", blocks)
                    .withColumn("slots", F.when(F.col("source_size") > 0, slots).otherwise(0)), "source-targets")
    uses = mix_slots(spark, sources, seed).groupBy("source_no", "block").agg(F.count("*").alias("uses"))
    end = F.col("start") + F.col("size")
    last = F.greatest(F.floor((end - 1) / block_words), F.floor(F.col("start") / block_words))
    pieces = in_streams(sizes, sources).withColumn("block", F.explode(
        F.sequence(F.floor(F.col("start") / block_words), last)))
    low = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    high = F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size"))
    return (pieces.withColumn("low", low).withColumn("high", high)
            .join(uses, ["source_no", "block"], "left")
            .withColumn("uses", F.coalesce("uses", F.lit(0))))


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    Returns one row per row of ``docs``: ``doc_id, size, source_size, target,
    taken``. Null text has size 0; a null source is a source of its own.
    """
    return (mixed_pieces(docs, **options)
            .groupBy("source_no", "chunk", "nth", "doc_id", "size", "source_size", "target")
            .agg(F.sum(F.col("uses") * (F.col("high") - F.col("low"))).cast("long").alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: each row of ``docs`` with the words that a pass takes from it.

    A document that the mix takes whole keeps its text as it is; one that it
    takes in part keeps the taken blocks, in order; one that it takes twice
    comes twice. Documents without words are not part of a mix. ``n_chars``, if
    there is one, follows the new text; all other columns stay, whatever their names. Rows that repeat ``doc_id``, source and
    text all get the words taken from the first of them.
    """
    pieces = mixed_pieces(docs, **options).where("uses > 0 and high > low")
    spans = (pieces.groupBy("source_no", "chunk", "nth", "doc_id", "text_hash", "size")
             .agg(F.array_sort(F.collect_list(F.struct("low", "high", "uses"))).alias("spans"))
             .groupBy(F.col("doc_id").alias("taken_id"), "text_hash", "size")
             .agg(F.min_by("spans", F.struct("source_no", "chunk", "nth")).alias("spans")))
    passes = spans.withColumn("turn", F.explode(F.sequence(
        F.lit(1).cast("long"), F.array_max(F.transform("spans", lambda s: s["uses"])))))
    passes = passes.withColumn("spans", F.filter("spans", lambda s: s["uses"] >= F.col("turn")))
    passes = passes.withColumn("whole", F.aggregate(
        "spans", F.lit(0).cast("long"), lambda n, s: n + s["high"] - s["low"]) == F.col("size"))

    def cut(words: Column) -> Column:
        return F.array_join(F.flatten(F.transform(F.col("spans"), lambda s: F.slice(
            words, (s["low"] + 1).cast("int"), (s["high"] - s["low"]).cast("int")))), "")

    old = F.col("row.text")
    part = F.transform(F.array(F.regexp_extract_all(old, F.lit(WORD_AND_GAP), F.lit(0))), cut)[0]
    rows = docs.select(F.struct("*").alias("row"))  # so that no column of theirs clashes with the spans
    taken = rows.join(passes, F.col("row.doc_id").eqNullSafe(F.col("taken_id")) & (F.xxhash64(old) == F.col("text_hash")))
    text = F.when(F.col("whole"), old).otherwise(part)
    out = taken.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the whole documents table and count the words taken from each document."""
    return words_taken(read_table(spark, folder, "documents"))
