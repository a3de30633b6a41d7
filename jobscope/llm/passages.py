"""Passages of text that recur, with small changes, in other documents.

Short runs of words, thinned out evenly, are the seeds. Every occurrence of a
seed is matched with the smallest document that holds it, and with the smallest
ones that also hold the same seed shortly before or after it. A common phrase
in some smaller document so takes no seed from a document that holds more of
the passage, and a passage in very many documents costs a few matches for each.
The matches of two documents are chained in order, and the chains are aligned
word by word. Most pairs of documents turn out to share no passage. This shows
already when each word is a single byte, so whole texts travel only for the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobscope.session import saved
from jobscope.sources.tables import read_table

SEED_WORDS = 4       # if four of five words are unchanged, so many in a row are somewhere
WINDOW = 20          # of so many seeds in a row at least one is kept
SHARE = 4            # besides, one seed in so many is kept whatever is around it
LEAST_WORDS = 50     # length of a passage
LEAST_MATCH = 0.8    # share of a passage's words that are the same in both documents
GAP_COST = 0.1       # for each word between two chained seeds, in either document
RESYNC = 4           # words that an alignment may skip on either side, and that must agree after it
SEED_BITS = 48       # of a seed's hash; equal hashes of different words are found out when texts are aligned
SKIPS = sorted(((p, q) for p in range(RESYNC + 1) for q in range(RESYNC + 1) if p or q), key=lambda s: (max(s), sum(s)))
PRIME = np.uint64(0x9E3779B97F4A7C15)

Span = tuple[int, int, int, int, int]


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and the hashes of all words in a row."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))  # without an empty word at either end
    coded = words.flatten().dictionary_encode()
    each = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False)) if len(coded) else np.zeros(0, np.uint64)
    return np.diff(words.offsets.to_numpy()), each[coded.indices.to_numpy()]


def seeds_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word position and hash of the seeds kept of each text, and marks of what is before and after.

    A seed is kept if its hash is the lowest of some window of seeds around it,
    so equal passages keep equal seeds wherever they stand, or if its hash alone
    says so, which changed words nearby do not affect. The marks are 15 bits
    of the lowest hash in the windows that end before the seed and start after it.
    """
    length, hashes = hashed_words(texts)
    count = np.maximum(length - SEED_WORDS + 1, 0)
    owner = np.repeat(np.arange(len(length)), count)
    position = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    first = np.repeat(np.cumsum(length) - length, count) + position
    mixed = np.zeros(len(first), np.uint64)
    for k in range(SEED_WORDS):
        mixed = (mixed ^ hashes[first + k]) * PRIME
        mixed ^= mixed >> np.uint64(29)
    place = np.arange(len(mixed)) + (owner + 1) * WINDOW  # room between texts, so that no window spans two
    line = np.full(len(mixed) + (len(length) + 2) * WINDOW, np.iinfo(np.uint64).max)
    line[place] = mixed
    lowest = np.lib.stride_tricks.sliding_window_view(line, WINDOW).min(1) if len(mixed) else line
    lowest = np.where(lowest == np.iinfo(np.uint64).max, 0, lowest)
    highest = np.lib.stride_tricks.sliding_window_view(lowest, WINDOW).max(1) if len(mixed) else line
    kept = (highest[place - WINDOW + 1] == mixed) | (mixed % SHARE == 0) if len(mixed) else np.zeros(0, bool)
    place = place[kept]
    before, after = ((lowest[at] & np.uint64(0x7FFF)).astype(np.int16)
                     for at in (np.maximum(place - SEED_WORDS - WINDOW + 1, 0), np.minimum(place + SEED_WORDS, len(lowest) - 1)))
    return owner[kept], position[kept], mixed[kept].view(np.int64), before, after


def document_seeds(docs: DataFrame) -> DataFrame:
    """``seed, doc_id, place`` for the seeds of every document; ``place`` is the position and 15 bits of each mark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                owner, position, seed, before, after = seeds_of(batch["text"])
                place = position << 30 | before.astype(np.int64) << 15 | after
                yield pa.RecordBatch.from_arrays([pa.array(seed & ((1 << SEED_BITS) - 1)), batch["doc_id"].take(pa.array(owner)),
                                                  pa.array(place)], ["seed", "doc_id", "place"])

    rows = docs.where("text is not null and doc_id is not null").select("doc_id", "text")
    return rows.mapInArrow(run, f"seed long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, place long")


def word_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id, words``: each text as one byte of the hash of every word. Equal words have equal bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                length, hashes = hashed_words(batch["text"])
                ends = np.cumsum(length)
                short = hashes.astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array([short[a:b].tobytes() for a, b in zip(ends - length, ends)], pa.binary())],
                    ["doc_id", "words"])

    rows = docs.where("text is not null and doc_id is not null").select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, words binary")


def seed_matches(seeds: DataFrame) -> DataFrame:
    """``doc_id, at, other_id, other_at, linked``: each seed with the smaller documents it is compared with.

    ``linked`` matches have a second seed in common, before or after the first.
    All windows use the one exchange by seed, and each reads its rows in order
    without holding a group in memory.
    """
    def first(*keys: str) -> Column:
        return F.first(F.struct(F.col("doc_id").alias("other_id"), F.col("at").alias("other_at"))).over(
            Window.partitionBy(*keys).orderBy("doc_id", "at"))

    seeds = seeds.repartition("seed").selectExpr("seed", "doc_id", "cast(place >> 30 as int) at", "(place >> 15) & 32767 before",
                                                 "place & 32767 after")
    order = Window.partitionBy("seed").orderBy("doc_id", "at")
    shared = (seeds.withColumn("any", first("seed")).withColumn("next", F.lead("at").over(order))
              .where("next is not null or any.other_id < doc_id").drop("next"))
    return (shared.withColumn("left", first("seed", "before")).withColumn("right", first("seed", "after"))
            .where("any.other_id < doc_id")
            .selectExpr("doc_id", "at", "left", "right",
                        "explode(array_distinct(filter(array(any, left, right), o -> o.other_id < doc_id))) as other")
            .selectExpr("doc_id", "at", "other.other_id", "other.other_at", "other = left or other = right as linked"))


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Split matches into chains that rise in both documents, best first.

    A chain gains by each seed and pays for the words between seeds. As the
    cost is linear, the best chain to extend at a match is a prefix maximum
    over the other document's positions, which a Fenwick tree keeps.
    """
    matches = sorted(set(matches))
    rank = {y: i for i, y in enumerate(sorted({y for _, y in matches}), 1)}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)
    score, before = [0.0] * len(matches), [-1] * len(matches)
    start = 0
    while start < len(matches):
        end = start
        while end < len(matches) and matches[end][0] == matches[start][0]:
            x, y = matches[end]
            best, at, i = -np.inf, -1, rank[y] - 1
            while i:
                if tree[i][1] >= 0 and tree[i][0] > best:
                    best, at = tree[i]
                i &= i - 1
            gain = best - GAP_COST * (x + y)
            score[end], before[end] = (SEED_WORDS + gain, at) if gain > 0 else (SEED_WORDS, -1)
            end += 1
        for n in range(start, end):  # matches at one position never follow each other
            x, y = matches[n]
            value, i = score[n] + GAP_COST * (x + y), rank[y]
            while i < len(tree):
                if tree[i][1] < 0 or tree[i][0] < value:
                    tree[i] = (value, n)
                i += i & -i
        start = end
    found, used = [], set()
    for n in sorted(range(len(matches)), key=score.__getitem__, reverse=True):
        chain = []
        while n >= 0 and n not in used:
            used.add(n)
            chain.append(matches[n])
            n = before[n]
        if chain:
            found.append(chain[::-1])
    return found


def follow(a: list | bytes, b: list | bytes, i: int, j: int, step: int) -> tuple[int, int, int]:
    """Align onwards from two equal words, forwards or backwards: the last equal words and how many agree.

    Where words differ, up to ``RESYNC`` words are skipped on either side to the
    nearest place from which as many agree again. Failing that, words are taken
    one for one as long as more of them agree than differ.
    """
    same = 0
    reach = step * RESYNC

    def agree(x: int, y: int) -> bool:
        last, other = x + reach - step, y + reach - step
        return (min(x, y, last, other) >= 0 and max(x, last) < len(a) and max(y, other) < len(b)
                and all(a[x + step * k] == b[y + step * k] for k in range(RESYNC)))

    def one_for_one(x: int, y: int) -> tuple[int, int]:
        equal = 0
        for n in range(1, 4 * RESYNC):
            p, q = x + step * n, y + step * n
            if not (0 <= p < len(a) and 0 <= q < len(b)):
                break
            equal += a[p] == b[q]
            if 2 * equal > n + 1:
                return n, equal
        return 0, 0

    last = (i - step, j - step)
    while 0 <= i < len(a) and 0 <= j < len(b):
        if a[i] == b[j]:
            last, same = (i, j), same + 1
            i, j = i + step, j + step
            continue
        skip = None
        for p, q in SKIPS:
            x, y = i + step * p, j + step * q
            if 0 <= x < len(a) and 0 <= y < len(b) and a[x] == b[y] and agree(x, y):
                skip = p, q
                break
        if skip is None:
            onward, equal = one_for_one(i, j)
            if not onward:
                break
            last, same = (i + step * onward, j + step * onward), same + equal
            i, j = last[0] + step, last[1] + step
            continue
        same += sum(a[i + step * k] == b[j + step * k] for k in range(min(skip)))
        i, j = i + step * skip[0], j + step * skip[1]
    return *last, same


def passages(a: list | bytes, b: list | bytes, matches: list[tuple[int, int]]) -> list[Span]:
    """Aligned passages of two word lists: start and end in each, and the words that agree.

    Each chain is followed from its first seed to both sides, and again from
    the next seed that this did not reach; parts that lie close together, in
    order, are one passage if enough of its words agree.
    """
    parts: list[Span] = []
    for chain in chains(matches):
        own: list[Span] = []
        for x, y in chain:
            if any(p[0] <= x < p[1] for p in own + parts):
                continue
            if a[x:x + SEED_WORDS] != b[y:y + SEED_WORDS]:
                continue
            end, other_end, right = follow(a, b, x, y, 1)
            start, other_start, left = follow(a, b, x - 1, y - 1, -1)
            own.append((start, end + 1, other_start, other_end + 1, right + left))
        parts += joined(a, b, own)
    return [p for p in parts if alike(p) and min(p[1] - p[0], p[3] - p[2]) >= LEAST_WORDS]


def joined(a: list | bytes, b: list | bytes, parts: list[Span]) -> list[Span]:
    """Join each part with the furthest one after it such that enough words agree over all of them."""
    found, at = [], 0
    while at < len(parts):
        best, upto = parts[at], at
        span = best
        for n in range(at + 1, len(parts)):
            part = parts[n]
            if span[1] > part[0] or span[3] > part[2]:
                break
            between = sum(x == y for x, y in zip(a[span[1]:part[0]], b[span[3]:part[2]]))
            span = (span[0], part[1], span[2], part[3], span[4] + between + part[4])
            if alike(span):
                best, upto = span, n
            elif span[4] < LEAST_MATCH / 2 * (span[1] - span[0]):
                break
        found.append(best)
        at = upto + 1
    return found


def alike(span: Span) -> bool:
    return span[4] >= LEAST_MATCH * max(span[1] - span[0], span[3] - span[2])


def pairs_with_passages(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs, once each, that have a passage when words are compared by one byte each.

    Few different words have the same byte, and hardly ever several in a row. If they do, a pair
    may be kept for nothing, which shows when its texts are aligned.
    """
    words = saved(word_bytes(docs), "word-bytes")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for n in range(batch.num_rows):
                a, b = (batch[c][n].as_py() for c in ("words", "other_words"))
                kept.append(bool(passages(a, b, [(m["at"], m["other_at"]) for m in batch["matches"][n].as_py()])))
            yield batch.select(["doc_id", "other_id", "matches"]).filter(pa.array(kept, pa.bool_()))

    both = (pairs.alias("pair").join(words.alias("own"), F.expr("pair.doc_id = own.doc_id"))
            .join(words.alias("other"), F.expr("pair.other_id = other.doc_id"))
            .selectExpr("pair.doc_id", "other_id", "matches", "own.words", "other.words as other_words"))
    found = both.mapInArrow(check, pairs.select("doc_id", "other_id", "matches").schema)
    return saved(found.groupBy("doc_id", "other_id").agg(F.first("matches").alias("matches")), "pairs-with-passages")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that a document shares with one of smaller id.

    Returns ``doc_id, start, end`` (word positions, the end not included),
    ``other_id, other_start, other_end`` and ``same_words``; at least 0.8 of the
    words agree. A passage that many documents share is listed once for each of
    them with a document of smaller id, so removing the listed spans leaves one
    copy. A changed passage is found where two of its seeds are unchanged from
    the same document. Words are what ASCII white space separates. Null texts and ids take
    no part; rows that repeat an id are read as one document each, not compared.
    """
    matches = (seed_matches(document_seeds(docs)).groupBy("doc_id", "other_id")
               .agg(F.collect_list(F.struct("at", "other_at")).alias("matches"), F.max("linked").alias("linked"))
               .where((F.size("matches") > 1) | F.col("linked")))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([linked or any(len(c) > 1 for c in chains([(m["at"], m["other_at"]) for m in row.as_py()]))
                                         for row, linked in zip(batch["matches"], batch["linked"].to_pylist())],
                                        pa.bool_()))

    pairs = pairs_with_passages(saved(matches.mapInArrow(chained, matches.schema), "chained-pairs"), docs)
    # Under the same column names on both sides, Spark deals the texts out once and reads them for both joins.
    texts = docs.where("text is not null").select("doc_id", "text")

    names = ["doc_id", "start", "end", "other_id", "other_start", "other_end", "same_words"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for n in range(batch.num_rows):
                a, b = (batch[c][n].as_py().encode().split() for c in ("text", "other_text"))
                found = passages(a, b, [(m["at"], m["other_at"]) for m in batch["matches"][n].as_py()])
                rows += [(n, *span) for span in found]
            n, start, end, other_start, other_end, same = zip(*rows) if rows else [()] * 6
            at = pa.array(n, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(at), pa.array(start, pa.int32()), pa.array(end, pa.int32()),
                 batch["other_id"].take(at), pa.array(other_start, pa.int32()), pa.array(other_end, pa.int32()),
                 pa.array(same, pa.int32())], names)

    kind = pairs.schema["doc_id"].dataType.simpleString()
    found = (pairs.alias("pair").join(texts.alias("own"), F.expr("pair.doc_id = own.doc_id"))
             .join(texts.alias("other"), F.expr("pair.other_id = other.doc_id"))
             .selectExpr("pair.doc_id", "other_id", "matches", "own.text", "other.text as other_text")
             .mapInArrow(align, f"doc_id {kind}, start int, end int, other_id {kind}, "
                                "other_start int, other_end int, same_words int"))
    # A span that lies within another of its document says nothing new.
    earlier = (Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "other_id", "other_start")
               .rowsBetween(Window.unboundedPreceding, -1))
    return found.withColumn("reached", F.max("end").over(earlier)).where("reached is null or reached < end").drop("reached")


def passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find the repeated passages of the whole documents table."""
    return repeated_passages(read_table(spark, folder, "documents"))
