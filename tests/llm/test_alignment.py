"""Tokenizer alignment against whole texts encoded at once and every pair of their tokens compared."""

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from jobscope.llm.alignment import align_tokenizers

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def spans(pieces):
    """``(id, start, end)`` in bytes."""
    found, at = [], 0
    for number, length in pieces:
        found.append((number, at, at + length))
        at += length
    return found


def by_pairs(rows):
    a_side, b_side = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a_side.encode_special_tokens = True
    texts = []
    for key, text in rows:
        a, b = [], []
        if text:
            encoded = a_side.encode(" " + text, add_special_tokens=False)
            # a byte-level token has one character for each byte
            a = spans([(i, len(t)) for i, t in zip(encoded.ids, encoded.tokens)])
            ids = b_side.encode(text)
            given = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()
                     for i, p in zip(ids, map(b_side.id_to_piece, ids))]
            b = spans([(i, len(g)) for i, g in zip(ids, given)])
            assert decoders.ByteLevel().decode(encoded.tokens) == " " + text
            if b"".join(given) != (" " + text).encode():
                a, b = [], []
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [[[str(i) for i, _, end in side if low < end <= high] for side in (a, b)] for low, high in zip([0, *ends], ends)]
        line = ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups)
        texts.append((key, len(a), len(b), len(groups), links, hashlib.sha256(line.encode()).hexdigest() if line else ""))
    counts = Counter(link for t in texts for link in t[4])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return sorted((*t[:4], len(t[4]), sum(counts[x] == most[x[1]] for x in t[4]), sum(counts[x] for x in t[4]), t[5]) for t in texts)


def odd_strings(n):
    """Random strings, made up for the test, of words, signs and awkward white space."""
    rng = random.Random(3)
    bits = ["a", "word", "It's", " 's", " ", " ", "  ", "\n", " \n", "\t", " ", " ", "\x1e", "\x85", "12", "3.5", "<|endoftext|>",
            "<s>", "</s>", "<0x41>", "<unk>", "▁", "é", "é", "字", "🙂", "...", "-", "ẞ", "​", "\x0b", "\x00", "ﬁ"]
    return ["".join(rng.choice(bits) for _ in range(rng.randrange(0, 25))) for _ in range(n)]


def test_equals_comparing_all_tokens(spark):
    rows = list(enumerate(odd_strings(1500)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, align_tokenizers(docs, A, B).collect())) == by_pairs(rows)


def test_real_and_repeated_texts(spark, sf0001, odd_docs):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").where("length(text) < 1500")
    docs = docs.unionByName(odd_docs.where("length(text) < 9000 or text is null").select("doc_id", "text"))
    found = align_tokenizers(docs.selectExpr("*", "1 as block", "2 as pair", "3 as part"), A, B)
    assert sorted(map(tuple, found.collect())) == by_pairs([tuple(r) for r in docs.collect()])
    assert align_tokenizers(docs.where("false"), A, B).count() == 0
