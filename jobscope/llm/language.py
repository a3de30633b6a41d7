"""Language identification with unigram models over a public piece vocabulary.

Each language has a probability for every piece of the vocabulary. The
probability of a word is the sum over all ways to cut it into pieces, which a
forward pass over its characters adds up; that of a text is the product over
its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
SAMPLE_PER_LANGUAGE = 2000   # documents that a language's probabilities are learned from, at most about
SMOOTHING = 0.1              # added to the count of every piece
UNKNOWN = 1e-7               # probability of a character that no piece holds, in any language
UNDETERMINED = "und"
REMEMBERED = 300_000         # words whose probabilities a worker keeps
STRETCH = 40                 # characters that are segmented together
START = "▁"             # how the vocabulary marks the start of a word


class PieceModel:
    """Piece probabilities, one for each language, and the words scored with them so far.

    The pieces are kept as a tree of characters, in arrays, so that many words
    are matched at once.
    """

    def __init__(self, languages: list[str], pieces: list[str], chances: np.ndarray):
        self.languages = languages
        self.known: dict[str, np.ndarray] = {}
        edges: dict[int, int] = {}  # (node, character) to the next node
        ends = {}
        for number, piece in enumerate(pieces):
            node = 0
            for c in piece:
                node = edges.setdefault(node << 21 | ord(c), len(edges) + 1)
            ends[node] = number
        self.edges = np.array(sorted(edges), np.int64)
        self.nodes = np.array([edges[e] for e in self.edges.tolist()], np.int64)
        self.chances = np.vstack([chances, np.zeros((1, len(languages)))])  # the last row: not a piece
        self.piece = np.full(len(edges) + 1, len(pieces), np.int64)
        self.piece[list(ends)] = list(ends.values())

    def stretches(self, words: list[str]) -> np.ndarray:
        """Log-probability of each short string in each language, summed over its segmentations."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.int64)
        sums = np.zeros((len(words), codes.shape[1] + 1, len(self.languages)))
        sums[:, 0] = 1
        for start in range(codes.shape[1] + 1):
            here = np.flatnonzero(length >= start)
            if start:  # no piece ends here in some language
                sums[here, start] = np.where(sums[here, start] > 0, sums[here, start], sums[here, start - 1] * UNKNOWN)
            node = np.zeros(len(here), np.int64)
            for at in range(start, codes.shape[1]):
                step = node << 21 | codes[here, at]
                edge = np.minimum(np.searchsorted(self.edges, step), len(self.edges) - 1)
                goes = self.edges[edge] == step
                here, node = here[goes], self.nodes[edge[goes]]
                if not len(here):
                    break
                sums[here, at + 1] += sums[here, start] * self.chances[self.piece[node]]
        return np.log(sums[np.arange(len(words)), length])

    def words(self, words: list[str]) -> np.ndarray:
        """Log-probabilities of words; long ones are scored in stretches of ``STRETCH`` characters."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = sorted((w for w in words if w not in self.known), key=len)
        for at in range(0, len(new), 10_000):
            some = new[at:at + 10_000]
            parts = [(i, word[k:k + STRETCH]) for i, word in enumerate(START + w for w in some)
                     for k in range(0, len(word), STRETCH)]
            found = np.zeros((len(some), len(self.languages)))
            for k in range(0, len(parts), 10_000):
                owner, text = zip(*parts[k:k + 10_000])
                np.add.at(found, list(owner), self.stretches(list(text)))
            self.known.update(zip(some, found))
        return np.array([self.known[w] for w in words]).reshape(len(words), len(self.languages))

    def texts(self, texts: pa.Array) -> np.ndarray:
        """Log-probability of each text in each language."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        each = self.words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        upto = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(each, axis=0)])
        return upto[offsets[1:]] - upto[offsets[:-1]]


def learn_pieces(labelled: DataFrame, vocabulary_path: str, sample: int = SAMPLE_PER_LANGUAGE) -> PieceModel:
    """Learn piece probabilities from ``text`` and ``lang``.

    Takes about ``sample`` documents of each language, chosen by a hash of the
    text. Rows without text or language are left out. The languages and, for
    each, the counts of the vocabulary's pieces come to the driver.
    """
    from sentencepiece import SentencePieceProcessor
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    languages = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    vocabulary = SentencePieceProcessor(model_file=vocabulary_path)
    usable = {i: vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())
              if not (vocabulary.is_unknown(i) or vocabulary.is_control(i) or vocabulary.is_byte(i))}
    if not languages:
        return PieceModel([], [], np.zeros((0, 0)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SentencePieceProcessor(model_file=vocabulary_path)
        for batch in batches:
            found: dict[str, np.ndarray] = {}
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                ids = encoder.encode(text.as_py(), num_threads=1)
                own = found.setdefault(lang, np.zeros(encoder.get_piece_size(), np.int64))
                own += np.bincount(ids, minlength=len(own)) if ids else 0
            for lang, own in found.items():
                ids = np.flatnonzero(own)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(ids), pa.string()), pa.array(ids),
                                                  pa.array(own[ids])], ["lang", "piece", "n"])

    share = F.create_map(*[F.lit(x) for lang, n in languages.items() for x in (lang, min(1.0, sample / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    counts = (chosen.mapInArrow(count, "lang string, piece long, n long")
              .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(languages)
    table = np.full((vocabulary.get_piece_size(), len(names)), SMOOTHING)
    np.add.at(table, (counts["piece"].to_numpy(np.int64), np.searchsorted(names, counts["lang"].to_numpy(str))
                      if len(counts) else np.zeros(0, np.int64)), counts["n"].to_numpy(np.float64))
    table /= table.sum(0)
    return PieceModel(names, list(usable.values()), table[list(usable)])


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its whole text alone.

    ``score`` is the language's share of the summed probability over all
    languages. Texts that are null or without a letter, and all texts when the
    model knows no language, get ``und`` and 0. Ties go to the first language
    by name; repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = np.array([*model.languages, UNDETERMINED])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                letters = pc.match_substring_regex(batch["text"], r"\p{L}").to_numpy(zero_copy_only=False)
                best, score = np.full(len(letters), len(names) - 1), np.zeros(len(letters))
                if len(names) > 1:
                    chances = shared.value.texts(batch["text"])
                    top = chances.max(1)
                    best = np.where(letters, chances.argmax(1), best)
                    score = np.where(letters, 1 / np.exp(chances - top[:, None]).sum(1), 0.0)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names[best].tolist(), pa.string()),
                                                  pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents that no model learns from; also those without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(True))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from three quarters of the documents table and identify the language of all of it."""
    docs = read_table(spark, folder, "documents")
    model = learn_pieces(docs.where(~held_out()), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
