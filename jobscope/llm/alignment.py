"""How the tokens of two tokenizers cover each other, text by text and over the corpus.

Both tokenizers cut at a single space between two words, so a text is the row of the
parts between such spaces, and a part that recurs is encoded and aligned once
for each batch. Within a part, an as-of join finds for each token start the
token of the other side that covers it; both directions together give all
overlaps.

How often two tokens overlap anywhere is only known after all texts were read. Texts
are therefore handled in blocks: a block names each pair of ids once, gets back
what the whole corpus says of it, and adds that up for its documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm.token_counts import slices_by_bytes
from jobscope.session import saved
from jobscope.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
BLOCK_BYTES = 8 << 20                        # text that is handled together, at least one document
CUT = re.compile(r"(?<=\S)(?= \S)")        # where a single space stands between two words
PARTS_TOGETHER = 50_000                      # parts that are aligned at once
FIGURES = ["n_a", "n_b", "n_groups", "n_links"]
SPACE = "▁"                             # how pieces write a space


class TokenizerPair:
    """Two tokenizers, with the bytes that each of their tokens stands for."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_path)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=piece_path)
        # Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, number in self.a.get_vocab().items():
            self.a_bytes[number] = bytes(map(byte_of.get, token)) if all(c in byte_of for c in token) else token.encode()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode()
                        for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        self.a_widths, self.b_widths = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))

    def encode(self, parts: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Ids of each part on both sides, and whether both stand for the part's own bytes. Parts start with a space."""
        a = [e.ids for e in self.a.encode_batch_fast(parts, add_special_tokens=False)]
        b = self.b.encode([p[1:] for p in parts], num_threads=1)  # this one adds the space
        wanted = list(map(str.encode, parts))
        return a, b, self.given_back(wanted, a, self.a_bytes) & self.given_back(wanted, b, self.b_bytes)

    @staticmethod
    def given_back(wanted: list[bytes], ids: list[list[int]], given: list[bytes]) -> np.ndarray:
        """Whether the tokens of each part stand for its bytes."""
        found = list(map(given.__getitem__, chain.from_iterable(ids)))
        upto = np.cumsum([0, *map(len, found)])[np.cumsum([0, *map(len, ids)])]
        if b"".join(found) == b"".join(wanted) and (np.diff(upto) == list(map(len, wanted))).all():
            return np.ones(len(wanted), bool)
        return np.array([b"".join(map(given.__getitem__, i)) == w for i, w in zip(ids, wanted)], bool)


def tokens(ids: list[list[int]], widths: np.ndarray) -> pd.DataFrame:
    """One row for each token: its part, id, and place in the bytes of all parts in a row."""
    frame = pd.DataFrame({"part": np.repeat(np.arange(len(ids)), list(map(len, ids))),
                          "id": np.fromiter(chain.from_iterable(ids), np.int64)})
    frame["end"] = np.cumsum(widths[frame["id"]])
    frame["start"] = frame["end"] - widths[frame["id"]]
    frame["token"] = np.arange(len(frame))
    return frame


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Every pair of tokens, one of each side, that share bytes of a part: ``part, a, b`` (token numbers)."""
    def covering(starts: pd.DataFrame, others: pd.DataFrame, names: list[str]) -> pd.DataFrame:
        joined = pd.merge_asof(starts[["start", "part", "token"]], others[["start", "part", "token"]], on="start", by="part",
                               suffixes=("", "_other"))
        return joined[["part", "token", "token_other"]].set_axis(["part", *names], axis=1)

    both = pd.concat([covering(a, b, ["a", "b"]), covering(b, a, ["b", "a"])[["part", "a", "b"]]], ignore_index=True)
    return both.drop_duplicates(["a", "b"])


def grouped(a: pd.DataFrame, b: pd.DataFrame, parts: int) -> tuple[np.ndarray, list[str]]:
    """For each part, the number of groups that common token ends cut it into, and the groups written out."""
    ends = np.intersect1d(a["end"], b["end"], assume_unique=True)
    written: list[str] = [""] * (len(a) + len(b))
    place, upto = [], []
    for side, mark in ((a, "|"), (b, ";")):
        last = np.isin(side["end"].to_numpy(), ends, assume_unique=True)
        group = np.cumsum(last) - last
        upto.append(np.concatenate([[0], np.flatnonzero(last) + 1]))  # tokens of this side before each group
        place.append((group, [f"{i}{mark}" if end else f"{i}," for i, end in zip(side["id"].tolist(), last.tolist())]))
    # a group's A ids stand before its B ids, and after all ids of earlier groups
    for (group, texts), others in zip(place, (upto[1], upto[0][1:])):
        for at, text in zip((np.arange(len(group)) + others[group]).tolist(), texts):
            written[at] = text
    groups = np.bincount(b["part"].to_numpy()[upto[1][1:] - 1], minlength=parts)
    sizes = np.cumsum([0, *(np.bincount(a["part"], minlength=parts) + np.bincount(b["part"], minlength=parts))]).tolist()
    return groups, ["".join(written[x:y]) for x, y in zip(sizes, sizes[1:])]


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, which may be empty."""
    upto = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(sizes)
    return upto[ends] - upto[ends - sizes]


class Aligned:
    """Some texts cut into parts, with each distinct part aligned once."""

    def __init__(self, texts: list[str], pair: TokenizerPair):
        known: dict[str, int] = {}
        cut = []
        for text in texts:
            cut.append([known.setdefault(p, len(known)) for p in CUT.split(" " + text)] if text else [])
        names = list(known)
        exact, written, links, figures = [], [], [], []
        for at in range(0, len(names), PARTS_TOGETHER):
            some = names[at:at + PARTS_TOGETHER]
            a_ids, b_ids, ok = pair.encode(some)
            a = tokens([i if good else [] for i, good in zip(a_ids, ok)], pair.a_widths)
            b = tokens([i if good else [] for i, good in zip(b_ids, ok)], pair.b_widths)
            found = overlaps(a, b).sort_values("part", kind="stable")
            groups, lines = grouped(a, b, len(some))
            links.append(a["id"].to_numpy()[found["a"]] << 32 | b["id"].to_numpy()[found["b"]])
            figures.append([*(np.bincount(side["part"], minlength=len(some)) for side in (a, b)), groups,
                            np.bincount(found["part"], minlength=len(some))])
            exact.append(ok)
            written += lines
        good = np.concatenate(exact) if exact else np.zeros(0, bool)
        parts = [own if good[own].all() else [] for own in cut]  # no tokens unless all bytes agree
        self.parts, self.sizes = np.array([p for own in parts for p in own], np.int64), np.array([len(own) for own in parts], np.int64)
        each = np.concatenate(figures, axis=1) if figures else np.zeros((len(FIGURES), 0), np.int64)
        self.columns = {name: pa.array(sums(values[self.parts], self.sizes)) for name, values in zip(FIGURES, each)}
        lines = ("".join([written[p] for p in own])[:-1] for own in parts)
        self.columns["groups_sha256"] = pa.array([hashlib.sha256(x.encode()).hexdigest() if x else "" for x in lines], pa.string())
        # the distinct pairs of ids, how many links of the texts hold each, and the pairs that each part links
        self.link_sizes = each[-1]
        self.pairs, self.links = np.unique(np.concatenate(links) if links else np.zeros(0, np.int64), return_inverse=True)
        times = np.repeat(np.bincount(self.parts, minlength=len(names)), self.link_sizes)
        self.times = np.bincount(self.links, times, len(self.pairs)).astype(np.int64)


BLOCK_ROWS = ("block long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "parts array<int>, links array<int>, link_sizes array<int>, number int, pair long, n long")

_pairs: dict[tuple[str, str], TokenizerPair] = {}


def blocks(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Aligned documents in blocks: a row for each document with the numbers of its parts, one row with
    the links of all parts, and a row for each distinct pair of ids with its links in the block."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    doc_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pairs.get((byte_path, piece_path)) or _pairs.setdefault((byte_path, piece_path), TokenizerPair(byte_path, piece_path))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            kinds = {"doc_id": batch["doc_id"].type, **dict.fromkeys(FIGURES, pa.int64()), "groups_sha256": pa.string(),
                     "parts": pa.list_(pa.int32()), "links": pa.list_(pa.int32()), "link_sizes": pa.list_(pa.int32()),
                     "number": pa.int32(), "pair": pa.int64(), "n": pa.int64()}
            at = 0
            for texts in slices_by_bytes(batch["text"], BLOCK_BYTES):
                found = Aligned(texts.to_pylist(), pair)
                parts = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(found.sizes)), pa.int32()), pa.array(found.parts, pa.int32()))
                for rows in ({"doc_id": batch["doc_id"].slice(at, len(texts)), **found.columns, "parts": parts},
                             {"links": pa.array([found.links], pa.list_(pa.int32())),
                              "link_sizes": pa.array([found.link_sizes], pa.list_(pa.int32()))},
                             {"number": pa.array(np.arange(len(found.pairs)), pa.int32()), "pair": pa.array(found.pairs),
                              "n": pa.array(found.times)}):
                    size = len(next(iter(rows.values())))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(size, block)), *[
                        rows.get(name, pa.nulls(size, kind)) for name, kind in kinds.items()]], ["block", *kinds])
                at += len(texts)
                block += 1

    return rows.mapInArrow(run, BLOCK_ROWS.format(kind=doc_type))


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align a byte-level tokenizer (A) with a sentence-piece tokenizer (B) over every text, after a space.

    Returns for each row ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), of groups that common
    token ends make (``n_groups``) and of overlapping pairs of tokens (``n_links``), ``groups_sha256`` (of the
    groups written as ``a1,a2|b1;a3|b2,b3``), and two figures of the whole corpus: ``n_best`` counts
    the links to the A id that overlaps their B id most often, ties included, and ``count_sum`` adds up how often the ids
    of each link overlap anywhere.

    Texts that are null, empty, or that a tokenizer does not give back byte for byte have no
    tokens: all figures are 0 and ``groups_sha256`` is empty. Repeated rows stay, and count as often as they occur;
    other columns are ignored. Both files must be readable on every worker.
    """
    rows = saved(blocks(docs, byte_path, piece_path), "aligned-blocks")
    named = rows.where("pair is not null").select("block", "number", "pair")
    counts = saved(rows.where("pair is not null").groupBy("pair").agg(F.sum("n").alias("count")), "pair-counts")
    b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b_id")
    most = counts.groupBy(b_id).agg(F.max("count").alias("most"))
    judged = counts.select("pair", "count", b_id).join(most, "b_id").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))

    def add_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        whole = texts.filter(pc.is_valid(texts["links"])).combine_chunks()
        texts = texts.filter(pc.is_valid(texts["parts"])).combine_chunks()
        links, link_sizes = (whole[c].combine_chunks().flatten() for c in ("links", "link_sizes"))
        parts = texts["parts"].combine_chunks()
        place = pairs["number"].to_numpy()
        columns = {name: texts[name] for name in ["doc_id", *FIGURES, "groups_sha256"]}
        for name, source in (("n_best", "best"), ("count_sum", "count")):
            values = np.zeros(len(place), np.int64)
            values[place] = pairs[source].to_numpy()
            each = sums(values[links.to_numpy()], link_sizes.to_numpy().astype(np.int64))
            columns[name] = pa.array(sums(each[parts.flatten().to_numpy()], pc.list_value_length(parts).to_numpy().astype(np.int64)))
        return pa.table(columns)

    doc_type = rows.schema["doc_id"].dataType.simpleString()
    texts = rows.where("pair is null").drop("number", "pair", "n").withColumn("within", F.col("block") + 0).drop("block")
    return (texts.groupBy("within").cogroup(named.join(judged, "pair").groupBy("block")).applyInArrow(
        add_up, f"doc_id {doc_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
        .select("doc_id", *FIGURES, "n_best", "count_sum", "groups_sha256"))


def alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Align the two public tokenizers over the whole documents table."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, folder, "documents"), os.path.join(tokenizers, BYTE_TOKENIZER),
                            os.path.join(tokenizers, PIECE_TOKENIZER))
