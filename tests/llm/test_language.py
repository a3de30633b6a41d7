"""Language identification: sums over all segmentations, and accuracy on held-out texts."""

import math
import os
import random

import numpy as np
import pytest

from jobscope.llm.language import UNKNOWN, PieceModel, identify, learn_pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def summed(text, chance):
    """All ways to cut ``text`` into pieces, one after another."""
    if not text:
        return 1.0
    return sum(chance[text[:n]] * summed(text[n:], chance) for n in range(1, len(text) + 1) if text[:n] in chance)


def test_forward_pass_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "ba", "aba", "▁ab", "c"]
    chances = np.random.default_rng(1).random((len(pieces), 2)) / 5
    model = PieceModel(["x", "y"], pieces, chances)
    words = ["", "a", "ab", "ababab", "cabba", "bbb"]
    for word, found in zip(words, model.words(words)):
        for lang in (0, 1):
            assert found[lang] == pytest.approx(math.log(summed("▁" + word, dict(zip(pieces, chances[:, lang])))))
    assert model.words(["zz"])[0] == pytest.approx(np.log(chances[0] * UNKNOWN ** 2))
    assert np.isfinite(model.words(["z" * 1000, "ab" * 5000])).all()


def test_held_out_accuracy(spark, odd_docs):
    stems = {"en": "the and with from house water there", "fr": "le les dans maison avec jour être",
             "de": "der und nicht haus wasser schön über"}
    rng = random.Random(6)

    def text(lang):  # made-up sentences of a few words
        return " ".join(rng.choice(stems[lang].split()) for _ in range(12))

    rows = [(i, text(lang), lang) for i, lang in enumerate(list(stems) * 60)]
    model = learn_pieces(spark.createDataFrame(rows[:90] + [(999, None, "en"), (998, "x", None)],
                                               "doc_id long, text string, lang string"), VOCABULARY)
    assert model.languages == ["de", "en", "fr"]
    found = identify(spark.createDataFrame(rows[90:], "doc_id long, text string, lang string"), model).collect()
    truth = {r[0]: r[2] for r in rows}
    assert sum(r.lang_pred == truth[r.doc_id] for r in found) >= 0.97 * len(found)
    odd = identify(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in odd if r.doc_id in (4, 5, 6)} == {"und"}


def test_nothing_to_learn_from(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = learn_pieces(none, VOCABULARY)
    assert {(r.lang_pred, r.score) for r in identify(odd_docs, model).collect()} == {("und", 0.0)}
    assert identify(none, model).count() == 0
