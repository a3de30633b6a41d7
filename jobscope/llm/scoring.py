"""How likely a text is, by a byte model that learns from the whole corpus.

The model is prediction by partial matching. A trie holds how often each byte
followed each context of up to five bytes. A byte that never followed the longest
context is looked for after the next shorter one: the model pays for the
escape, and leaves out the bytes that the longer context would have predicted.

The trie grows with the corpus, so no worker holds it. It is dealt out in parts,
and so are the counts of words. Documents are handled in blocks. A block asks each part
once for the different runs of six bytes, or words, that it has there, in one
packed list; the answers come back in the order of the list, and the block adds up those of
its documents. Its traffic so depends on how many different runs it has, not on its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm.token_counts import slices_by_bytes
from jobscope.session import saved
from jobscope.sources.tables import read_table

CONTEXT = 5                   # bytes that a prediction looks back
BRANCH = 3                    # bytes of context that runs of one branch of the trie share
BLOCK_BYTES = 8 << 20         # text that is handled together, at least one document
PART_BYTES = 32 << 20         # text for each part of the trie and of the word counts
MOST_PARTS = 1 << 16          # beyond them parts grow, though only with the number of different runs and words
ADDED_TOGETHER = 4_000_000    # counts that wait until they are added up
END = "\n"                    # ends each text; no word holds it
LOWER = np.array([b | 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def followed(run: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` bytes of context and the byte after them, of longer runs."""
    return run & np.int64((1 << 8 * (order + 1)) - 1)


class Level:
    """Contexts of one length: what followed each of them, and how often."""

    def __init__(self, runs: np.ndarray, times: np.ndarray, order: int, shorter: Level | None = None):
        self.order = order
        self.runs, at = np.unique(followed(runs, order), return_inverse=True)
        self.times = np.bincount(at, times, len(self.runs))
        self.contexts, at = np.unique(self.runs >> 8, return_inverse=True)
        self.total = np.bincount(at, self.times, len(self.contexts))
        self.kinds = np.bincount(at, minlength=len(self.contexts)).astype(float)
        # how often these bytes followed the next shorter context, which leaves them out after an escape
        again = found(shorter.runs, shorter.times, followed(self.runs, order - 1)) if shorter else np.zeros(len(at))
        self.covered = np.bincount(at, again, len(self.contexts))


def found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Values of the wanted keys, 0 for those that are not there; ``keys`` are in order."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def levels(runs: np.ndarray, times: np.ndarray, orders: range, below: list[Level] | None = None) -> list[Level]:
    """The trie's levels for contexts of the given lengths, shortest first, on top of ``below``."""
    known = times > 0
    built = list(below or [])
    for order in orders:
        built.append(Level(runs[known], times[known], order, built[-1] if built else None))
    return built


def log_chances(trie: list[Level], runs: np.ndarray) -> np.ndarray:
    """Base-10 log-probability of the last byte of each run after the others.

    Of all that followed a context, each kind of byte gives half an occurrence to the escape.
    """
    score, waiting = np.zeros(len(runs)), np.arange(len(runs))
    covered, left_out = np.zeros(len(runs)), np.zeros(len(runs))
    for level in reversed(trie):
        run = followed(runs[waiting], level.order)
        total, kinds, covers = (found(level.contexts, v, run >> 8) for v in (level.total, level.kinds, level.covered))
        times = found(level.runs, level.times, run)
        of, new = total - covered[waiting], kinds - left_out[waiting]
        hit, escape = times > 0, (times == 0) & (new > 0)
        score[waiting[hit]] += np.log10((times[hit] - 0.5) / of[hit])
        score[waiting[escape]] += np.log10(0.5 * new[escape] / of[escape])
        covered[waiting], left_out[waiting] = covers, kinds
        waiting = waiting[~hit]
    score[waiting] -= np.log10(256 - left_out[waiting])  # never seen at all: any of the other bytes
    return score


class Coded:
    """Words and byte runs of some texts, each listed once, and where each text uses them."""

    def __init__(self, texts: pa.Array):
        validity, offsets, data = texts.buffers()
        plain = LOWER[np.frombuffer(data, np.uint8)] if data else np.zeros(0, np.uint8)
        lower = pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(plain), validity, offset=texts.offset)
        words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lower))
        coded = words.flatten().dictionary_encode()
        real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[coded.indices.to_numpy()]
        self.words = pa.concat_arrays([coded.dictionary, pa.array([END])])  # each text has one end besides its words
        self.word = coded.indices.to_numpy()[real]
        self.text = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))[real]
        # Each text starts as if after as many line feeds as a context holds, and ends with one.
        line = pc.binary_join(words, " ")
        length = pc.binary_length(line).to_numpy() + 1
        self.starts = np.cumsum(length) - length
        joined = np.frombuffer((END * CONTEXT + (END * CONTEXT).join(line.to_pylist()) + END).encode(), np.uint8)
        runs = np.zeros(len(joined) - CONTEXT, np.int64)
        for k in range(CONTEXT + 1):
            runs <<= 8
            runs |= joined[k:k + len(runs)]
        inside = np.ones(len(runs), bool)
        inside[(self.starts[1:, None] + np.arange(len(texts) - 1)[:, None] * (CONTEXT - 1) + np.arange(CONTEXT - 1)).ravel()] = False
        coded = pa.array(runs[inside]).dictionary_encode()
        self.runs, self.run = coded.dictionary, coded.indices.to_numpy()

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum over the words and the end of each text."""
        return np.bincount(self.text, word_values[self.word], len(self.starts)) + word_values[-1]


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def packed_runs(runs: np.ndarray) -> bytes:
    """Runs in rising order, as the steps between them."""
    return packed(np.diff(runs, prepend=0))


def unpacked_runs(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data))


def packed_words(words: list[str]) -> bytes:
    return zstandard.compress(" ".join(words).encode(), 1)


def unpacked_words(data: bytes) -> list[str]:
    return zstandard.decompress(data).decode().split(" ")


def packed_table(columns: dict[str, pa.Array]) -> bytes:
    batch, sink = pa.RecordBatch.from_pydict(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def dealt(keys: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of runs or words by part and then by value, and the part of each in that order.

    Runs of one branch share a part. Runs have even part numbers and words odd ones.
    """
    order = pc.sort_indices(keys).to_numpy()
    if pa.types.is_string(keys.type):
        part = (pd.util.hash_array(keys.to_numpy(zero_copy_only=False), categorize=False) % np.uint64(parts)).astype(np.int64) * 2 + 1
    else:
        branch = keys.to_numpy() >> 8 & (1 << 8 * BRANCH) - 1
        part = (branch * 2654435761 >> 16) % parts * 2
    order = order[np.argsort(part[order], kind="stable")]
    return order, part[order]


def blocks(docs: DataFrame, learns: Column, parts: int) -> DataFrame:
    """Documents in blocks: a row with the packed texts of each, and rows with what it asks each part.

    ``keys`` are the runs or words, and ``n`` their uses in the documents that the model learns from.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in slices_by_bytes(batch["text"], BLOCK_BYTES):
                coded = Coded(texts)
                ids, learns = (batch[c].slice(at, len(texts)) for c in ("doc_id", "learns"))
                learns = learns.to_numpy(zero_copy_only=False)
                length = np.diff([*coded.starts, len(coded.run)])
                of_words = np.append(np.bincount(coded.word[learns[coded.text]], minlength=len(coded.words) - 1), learns.sum())
                of_runs = np.bincount(coded.run[np.repeat(learns, length)], minlength=len(coded.runs))
                asked = []
                for keys, n in ((coded.runs, of_runs), (coded.words, of_words)):
                    order, part = dealt(keys, parts)
                    for some in np.split(np.arange(len(order)), np.flatnonzero(np.diff(part)) + 1):
                        mine = keys.take(pa.array(order[some]))
                        asked.append((part[some[0]], packed_runs(mine.to_numpy()) if keys is coded.runs else packed_words(mine.to_pylist()),
                                      packed(n[order[some]].astype(np.int64))))
                part, keys, n = zip((None, None, None), *asked)
                whole = [packed_table({"doc_id": ids, "text": texts}), *[None] * len(asked)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), block)), pa.array(whole, pa.binary()), pa.array(part, pa.int64()),
                     pa.array(keys, pa.binary()), pa.array(n, pa.binary())], ["block", "texts", "part", "keys", "n"])
                at += len(texts)
                block += 1

    return rows.mapInArrow(run, "block long, texts binary, part long, keys binary, n binary")


def add_runs(lists: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Different runs in rising order with the sums of their counts; few lists wait at a time."""
    def added() -> tuple[np.ndarray, np.ndarray]:
        runs, at = np.unique(np.concatenate([r for r, _ in waiting]), return_inverse=True)
        return runs, np.bincount(at, np.concatenate([n for _, n in waiting]), len(runs)).astype(np.int64)

    waiting, size, limit = [], 0, ADDED_TOGETHER
    for runs, n in lists:
        waiting.append((runs, n))
        size += len(runs)
        if size > limit:
            waiting = [added()]
            size = len(waiting[0][0])
            limit = ADDED_TOGETHER + 2 * size
    return added()


def part_counts(asked: DataFrame, parts: int) -> DataFrame:
    """``part, keys, n, known, total``: all runs or words of each part, and how often the model learns them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("part", "keys", "n"))))
        for part, mine in groupby(rows, itemgetter(0)):
            if part % 2:
                times: dict[str, int] = {}
                for _, keys, n in mine:
                    for word, k in zip(unpacked_words(keys), unpacked(n).tolist()):
                        times[word] = times.get(word, 0) + k
                keys, n = packed_words(list(times)), np.array(list(times.values()), np.int64)
            else:
                runs, n = add_runs((unpacked_runs(keys), unpacked(n)) for _, keys, n in mine)
                keys = packed_runs(runs)
            yield pa.RecordBatch.from_pylist([{"part": part, "keys": keys, "n": packed(n), "known": int((n > 0).sum()), "total": int(n.sum())}])

    return (asked.repartition(2 * parts, "part").sortWithinPartitions("part")
            .mapInArrow(run, "part long, keys binary, n binary, known long, total long"))


def short_contexts(counts: DataFrame) -> list[Level]:
    """The trie's levels above its branches: at most 2^24 runs of three bytes, which every worker gets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, n in zip(batch["keys"].to_pylist(), batch["n"].to_pylist()):
                runs, times = add_runs(iter([(followed(unpacked_runs(keys), BRANCH - 1), unpacked(n))]))
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(times)], ["run", "n"])

    low = (counts.where("part % 2 = 0").select("keys", "n").mapInArrow(run, "run long, n long")
           .where("n > 0").groupBy("run").agg(F.sum("n").alias("n")).toPandas())
    return levels(low["run"].to_numpy(np.int64), low["n"].to_numpy(np.int64), range(BRANCH))


def answers(asked: DataFrame, counts: DataFrame, parts: int) -> DataFrame:
    """``block, part, found``: log-probabilities of the runs, or counts of the words, that a block asks a part for.

    A task holds one part at a time, and reads the questions to it one after another.
    """
    shared = asked.sparkSession.sparkContext.broadcast(short_contexts(counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = chances = times = None
        for batch in batches:
            found = []
            for part, block, keys, n in zip(*(batch[c].to_pylist() for c in ("part", "block", "keys", "n"))):
                if block is None and part % 2:
                    times = dict(zip(unpacked_words(keys), unpacked(n).tolist()))
                elif block is None:
                    runs, n = unpacked_runs(keys), unpacked(n)
                    chances = log_chances(levels(runs, n, range(BRANCH, CONTEXT + 1), shared.value), runs)
                elif part % 2:
                    found.append((block, part, packed(np.array([times[w] for w in unpacked_words(keys)], np.int64))))
                else:
                    found.append((block, part, packed(chances[np.searchsorted(runs, unpacked_runs(keys))])))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.binary()))],
                                                 ["block", "part", "found"])

    learned = counts.select("part", F.lit(None).cast("long").alias("block"), "keys", "n")
    return (learned.unionByName(asked).repartition(2 * parts, "part").sortWithinPartitions("part", F.asc_nulls_first("block"))
            .mapInArrow(run, "block long, part long, found binary"))


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """Log-probability of every text, to base 10, by a model of those rows where ``learns`` is true.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. Texts are read with A-Z
    in lower case and one space for each run of ASCII white space. Tokens are the words and one end for
    each text; ``n_known`` of them occur in the training texts, which have ``train_tokens`` in
    all. ``base_score`` adds up the tokens' own smoothed frequencies, for comparison; ``score`` is that of the
    byte model. Null texts count as empty and have the end alone. Repeated rows stay, and count as
    often as they occur; other columns are ignored. With nothing to learn from, all bytes are equally likely.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(size // PART_BYTES + 1, MOST_PARTS)
    rows = saved(blocks(docs, learns, parts), "text-blocks")
    asked = rows.where("part is not null").select("part", "block", "keys", "n")
    counts = saved(part_counts(asked, parts), "part-counts")
    known = counts.where("part % 2 = 1").agg(F.coalesce(F.sum("total"), F.lit(0)).alias("tokens"),
                                             F.coalesce(F.sum("known"), F.lit(0)).alias("words")).first()

    def add_up(block: pa.Table, found: pa.Table) -> pa.Table:
        texts = pa.ipc.open_stream(block["texts"][0].as_buffer()).read_all()
        coded = Coded(texts["text"].combine_chunks())
        found = found.sort_by("part")
        values = []
        for keys, odd, kind in ((coded.runs, 0, np.float64), (coded.words, 1, np.int64)):
            mine = [unpacked(f, kind) for part, f in zip(found["part"].to_pylist(), found["found"].to_pylist()) if part % 2 == odd]
            values.append(np.empty(len(keys)))
            values[-1][dealt(keys, parts)[0]] = np.concatenate(mine)
        of_runs, times = values
        return pa.table({
            "doc_id": texts["doc_id"], "n_tokens": pa.array(coded.sums(np.ones(len(times))).astype(np.int64)),
            "n_known": pa.array(coded.sums((times > 0).astype(float)).astype(np.int64)),
            "base_score": pa.array(coded.sums(np.log10((times + 1) / (known.tokens + known.words + 1)))),
            "score": pa.array(np.add.reduceat(of_runs[coded.run], coded.starts))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = rows.where("part is null").select(F.col("block").alias("within"), "texts")
    scored = (texts.groupBy("within").cogroup(answers(asked, counts, parts).groupBy("block"))
              .applyInArrow(add_up, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(known.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def held_out() -> Column:
    """A fixed seventh of all documents that the model does not learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole documents table, learning from six sevenths of it."""
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
