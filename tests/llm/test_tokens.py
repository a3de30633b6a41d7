"""Token counts and packing against the tokenizers applied to whole texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from jobscope.llm.packing import best_fit, completed, pack_documents, training_sequences
from jobscope.llm.token_counts import PartCounter, count_tokens, slices_by_bytes, token_counts

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts(n):
    """Random strings, made up for the test, of words and awkward white space."""
    rng = random.Random(1)
    bits = ["a", "word", "It's", " 's", " ", "  ", "\n", " \n", "\t", " ", "  ", "\x1e", "\x1c", "\x85", "12",
            "3.5", "<|endoftext|>", "<|ENDOFTEXT|>", "é", "é", "字", "🙂", "...", "-", "ẞ", "İ", "​", "\x0b"]
    return ["".join(rng.choice(bits) for _ in range(rng.randrange(0, 30))) for _ in range(n)] + ["", " ", "  ", "x" * 9000]


def test_counts_equal_whole_text_encoding():
    texts = odd_texts(4000)
    tokenizer = Tokenizer.from_file(BYTES)
    whole = [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert count_tokens(pa.array(texts), PartCounter(BYTES)).tolist() == whole


def test_slices_cover_everything():
    texts = pa.array(["abc", "", "d" * 50, "e"] * 5)
    parts = list(slices_by_bytes(texts, 10))
    assert sum((p.to_pylist() for p in parts), []) == texts.to_pylist()


def test_token_counts_of_odd_rows(spark, odd_docs):
    tokenizer = Tokenizer.from_file(BYTES)
    expected = sorted((r.doc_id, len((r.text or "").encode()), n := len(tokenizer.encode(r.text or "")), n > 1024)
                      for r in odd_docs.collect())
    assert sorted(map(tuple, token_counts(odd_docs, BYTES).collect())) == expected
    assert token_counts(odd_docs.where("false"), BYTES).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_completion_packs_everything_and_never_worse(seed):
    rng = random.Random(seed)
    sizes = [rng.randrange(1, rng.choice([30, 101])) for _ in range(80)]
    found = completed(sizes, 100, 5000)
    assert sorted(s for b in found for s in b) == sorted(sizes)
    assert all(sum(b) <= 100 for b in found) and len(found) <= len(best_fit(sizes, 100))


def test_completion_beats_best_fit():
    sizes = [60, 50, 30, 20, 20, 20]  # best fit: 60+30, 50+20+20, 20
    assert len(best_fit(sizes, 100)) == 3
    assert len(completed(sizes, 100)) == 2


def test_packing_round_trip(spark):
    texts = odd_texts(500) + ["word " * 10_000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = pack_documents(docs, WORDS, with_ids=True).cache()
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(WORDS)
    by_doc = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = by_doc.setdefault(r.doc_id, [])
        assert r.start == len(ids) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        ids += r.ids
    assert by_doc == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    sequences = {r.sequence_id: r.ids for r in training_sequences(packed).collect()}
    for r in rows:
        assert sequences[r.sequence_id][r.offset:r.offset + r.length] == r.ids
    assert all(len(s) <= 4096 for s in sequences.values())
    assert len(sequences) == -(-sum(r.length for r in rows) // 4096)
    assert pack_documents(docs.where("false"), WORDS).count() == 0
