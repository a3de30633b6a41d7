"""Token counts of whole texts with a byte-level BPE tokenizer.

Only lengths leave the Python workers. A text is split where a single space
stands between two other characters: the tokenizer never joins what such a
space separates, so the counts of the parts add up to that of the whole text.
Parts that recur are encoded once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
MAX_TOKENS = 1024
BATCH_BYTES = 8 << 20      # text that is split and looked up at once
ENCODE_BYTES = 1 << 20     # new parts that are encoded at once
REMEMBERED = 400_000       # parts whose counts a worker keeps

SAFE = re.compile(r"(?<=\S) (?=\S)")
MARK = "\x1e"
# A space beside other white space, or the mark itself: such texts are split by SAFE instead.
UNSAFE = r" [\s\p{Z}\x0b\x1c-\x1f\x{85}]|[\s\p{Z}\x0b\x1c-\x1f\x{85}] |\x1e"

_counters: dict[str, PartCounter] = {}


class PartCounter:
    """Counts tokens of text parts and remembers them for the next batches."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def counts(self, parts: list[str]) -> np.ndarray:
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        new = [p for p in parts if p not in known]
        for some in by_bytes(new, ENCODE_BYTES):
            known.update(zip(some, map(len, self.tokenizer.encode_batch_fast(some, add_special_tokens=False))))
        return np.fromiter(map(known.__getitem__, parts), np.int64, len(parts))


def by_bytes(texts: list[str], limit: int) -> Iterator[list[str]]:
    """Cut a list into runs of about ``limit`` characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run


def slices_by_bytes(texts: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Cut an Arrow text array into slices of about ``limit`` bytes, at least one text each."""
    upto = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        done = upto[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(upto, done + limit, "right")))
        yield texts.slice(at, end - at)
        at = end


def count_tokens(texts: pa.Array, counter: PartCounter) -> np.ndarray:
    """Tokens of each text, as encoding it whole would give them."""
    unsafe = pc.match_substring_regex(texts, UNSAFE)
    plain = pc.if_else(unsafe, "", texts)
    parts = pc.split_pattern(pc.replace_substring(plain, " ", MARK + " "), MARK)
    coded = parts.flatten().dictionary_encode()
    each = counter.counts(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
    ends = np.concatenate([[0], np.cumsum(each)])
    offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    counts = ends[offsets[1:]] - ends[offsets[:-1]]
    for i in np.flatnonzero(unsafe.to_numpy(zero_copy_only=False)):
        first, *rest = SAFE.split(texts[int(i)].as_py())
        counts[i] = counter.counts([first]).sum() + counter.counts([" " + p for p in rest]).sum()
    return counts


def token_counts(docs: DataFrame, tokenizer_path: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Counts are those of the whole text, without added special tokens,
    truncation or padding. A null text counts as empty: no bytes, no tokens.
    Repeated rows stay repeated; other columns are ignored.
    ``tokenizer_path`` must be readable on every worker.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _counters:
            _counters[tokenizer_path] = PartCounter(tokenizer_path)
        for batch in batches:
            texts = batch["text"]
            found = [count_tokens(part, _counters[tokenizer_path]) for part in slices_by_bytes(texts, BATCH_BYTES)]
            counts = np.concatenate(found) if found else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.cast(pc.binary_length(texts), pa.int64()), pa.array(counts),
                 pa.array(counts > max_tokens)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of the whole documents table with the public 50k byte-level BPE."""
    return token_counts(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
