"""The byte model against one that keeps its contexts in dictionaries and looks at one byte after another."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from jobscope.llm.scoring import END, Coded, score_texts, scoring_job


def plain(text):
    return b" ".join((text or "").encode().lower().split())


def by_hand(rows):
    """``rows`` are (key, text, learns); the same figures, worked out one by one."""
    words, after = Counter(), defaultdict(Counter)
    for _, text, learns in rows:
        if learns:
            words.update([*plain(text).split(), b"\n"])
            line = b"\n" * 5 + plain(text) + b"\n"
            for at in range(5, len(line)):
                for order in range(6):
                    after[line[at - order:at]][line[at]] += 1
    total, kinds, found = sum(words.values()), len(words), []
    for key, text, _ in rows:
        tokens = [*plain(text).split(), b"\n"]
        base = sum(math.log10((words[t] + 1) / (total + kinds + 1)) for t in tokens)
        score, line = 0.0, b"\n" * 5 + plain(text) + b"\n"
        for at in range(5, len(line)):
            out = set()
            for order in range(5, -1, -1):
                left = {b: n for b, n in after[line[at - order:at]].items() if b not in out}
                if line[at] in left:
                    score += math.log10((left[line[at]] - 0.5) / sum(left.values()))
                    break
                if left:
                    score += math.log10(0.5 * len(left) / sum(left.values()))
                    out |= set(left)
            else:
                score -= math.log10(256 - len(out))
        found.append((key, len(tokens), sum(t in words for t in tokens), total, base, score))
    return found


def same(found, expected):
    found, expected = sorted(map(tuple, found)), sorted(expected)
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    np.testing.assert_allclose([r[4:] for r in found], [r[4:] for r in expected], rtol=1e-9)


def test_runs_stay_within_their_text():
    coded = Coded(pa.array(["x", "Ab  c ", "", " "])[1:])
    assert [bytes(r.as_py().to_bytes(6, "big")) for r in coded.runs.take(pa.array(coded.run))] == [
        b"\n\n\n\n\na", b"\n\n\n\nab", b"\n\n\nab ", b"\n\nab c", b"\nab c\n", b"\n\n\n\n\n\n", b"\n\n\n\n\n\n"]
    assert coded.words.take(pa.array(coded.word)).to_pylist() == ["ab", "c"] and coded.words[-1].as_py() == END


def test_equals_one_byte_after_another(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r.doc_id, r.text, r.doc_id % 3 > 0) for r in docs.collect()]
    same(score_texts(docs.repartition(3), F.col("doc_id") % 3 > 0).collect(), by_hand(rows))


def test_odd_rows(spark, odd_docs):
    docs = odd_docs.selectExpr("*", "1 as word", "2 as block", "3 as n")
    rows = [(r.doc_id, r.text, r.doc_id < 9) for r in docs.collect()]
    same(score_texts(docs, F.col("doc_id") < 9).collect(), by_hand(rows))
    same(score_texts(docs, F.lit(None).cast("boolean")).collect(), by_hand([(k, t, False) for k, t, _ in rows]))
    assert score_texts(docs.where("false"), F.lit(True)).count() == 0


def test_more_text_predicts_unseen_texts_better(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    all_scores = scoring_job(spark, sf001).where("held_out").agg(F.sum("score")).first()[0]
    some = score_texts(docs, part == 3).join(docs.where(part == 2), "doc_id").agg(F.sum("score")).first()[0]
    n_bytes = sum(len(plain(r.text)) + 1 for r in docs.where(part == 2).collect())
    assert all_scores > some > -n_bytes * math.log10(256) / 2
