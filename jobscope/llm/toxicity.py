"""Toxicity classification with a chain of linear models.

The categories are predicted in order. Each has a logistic model over the
words and word beginnings of a text and over the probabilities of the
categories before it. So that a later model learns from earlier predictions as
they will be on new texts, it is trained with out-of-fold ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.session import saved
from jobscope.sources.tables import read_table

TRAINING_ROWS = 8000    # labelled documents that the models learn from, at most about
FEATURES = 768          # most telling words and beginnings that the models use
LEAST_CHI2 = 24.0       # association with a category below which a feature is left out
FOLDS = 3
PENALTY = 1.0
THRESHOLD = 0.5
BEGINNINGS = (4, 5, 6)  # lengths of word beginnings, which catch compounds
EDGES = ".,;:!?\"'()[]{}<>*_-|/\\%&#$=+~`"


@dataclass
class Chain:
    """Weights by feature and category; row ``f`` of ``weights`` belongs to the feature numbered ``f``."""

    categories: list[str]
    features: dict[str, int]
    weights: np.ndarray       # features x categories
    links: np.ndarray         # earlier categories x categories
    offsets: np.ndarray

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        """Category probabilities, in chain order, from each text's summed feature weights."""
        found = np.zeros_like(sums)
        for c in range(sums.shape[1]):
            found[:, c] = logistic(sums[:, c] + self.offsets[c] + found[:, :c] @ self.links[:c, c])
        return found


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def word_features(word: str) -> list[str]:
    """A word without edge punctuation, its beginnings, and what punctuation it ends in."""
    plain = word.strip(EDGES)
    found = [plain] if plain else []
    found += [plain[:n] + "*" for n in BEGINNINGS if len(plain) > n]
    if len(plain) + 1 < len(word):
        found.append("$" + word[-3:])
    return found


def feature_pairs(texts: pa.Array, numbers: dict[str, int] | None = None) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Which text has which feature, each pair once. Without ``numbers``, all features are numbered anew."""
    words = pc.ascii_split_whitespace(texts)
    coded = pc.utf8_lower(words.flatten()).dictionary_encode()
    fresh: dict[str, int] = {}
    of_word, feature = [], []
    for at, word in enumerate(coded.dictionary.to_pylist()):
        for name in word_features(word):
            number = fresh.setdefault(name, len(fresh)) if numbers is None else numbers.get(name)
            if number is not None:
                of_word.append(at)
                feature.append(number)
    of_word, feature = np.array(of_word, np.int64), np.array(feature, np.int64)
    length = np.bincount(of_word, minlength=len(coded.dictionary))
    first = np.concatenate([[0], np.cumsum(length)])
    index = coded.indices.to_numpy()
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    owner, index = owner[length[index] > 0], index[length[index] > 0]
    step = np.arange(length[index].sum()) - np.repeat(np.cumsum(length[index]) - length[index], length[index])
    pairs = np.unique(np.repeat(owner, length[index]) * (1 << 32) + feature[np.repeat(first[index], length[index]) + step])
    return pairs >> 32, pairs & 0xFFFFFFFF, list(fresh)


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Weights of a logistic regression, the offset last: Newton steps solved by conjugate gradients."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    y = y.astype(x.dtype)
    held = np.full(x.shape[1], penalty, x.dtype)
    held[-1] = 1e-3
    w = np.zeros(x.shape[1], x.dtype)
    for _ in range(12):
        p = logistic(x @ w)
        gradient = x.T @ (p - y) + held * w
        curve = np.maximum(p * (1 - p), 1e-6)
        step, rest = np.zeros_like(w), -gradient
        way, size = rest.copy(), rest @ rest
        enough = 1e-5 * size
        for _ in range(25):
            if size <= enough:
                break
            turned = x.T @ (curve * (x @ way)) + held * way
            length = size / (way @ turned)
            step += length * way
            rest = rest - length * turned
            size, before = rest @ rest, size
            way = rest + size / before * way
        w += step
        if np.abs(step).max(initial=0) < 1e-3:
            break
    return w


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: int = FOLDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights, links and offsets of a classifier chain over the columns of ``labels``."""
    n, count = labels.shape
    weights, links, offsets = np.zeros((x.shape[1], count)), np.zeros((count, count)), np.zeros(count)
    earlier = np.zeros((n, 0), x.dtype)
    fold = np.arange(n) % folds
    for c in range(count):
        inputs = np.hstack([x, earlier])
        out_of_fold = np.zeros(n, x.dtype)
        if c + 1 < count:
            for f in range(folds):
                w = fit_linear(inputs[fold != f], labels[fold != f, c])
                out_of_fold[fold == f] = logistic(inputs[fold == f] @ w[:-1] + w[-1])
        w = fit_linear(inputs, labels[:, c])
        weights[:, c], links[:c, c], offsets[c] = w[:x.shape[1]], w[x.shape[1]:-1], w[-1]
        earlier = np.hstack([earlier, out_of_fold[:, None]])
    return weights, links, offsets


def training_documents(docs: DataFrame, labels: DataFrame, categories: list[str], rows: int) -> DataFrame:
    """About ``rows`` labelled documents, as many with the last category as without it.

    The choice goes by a hash of the id, so reruns agree. Its size is bounded,
    which lets it be sent to the documents instead of moving their texts.
    """
    usable = labels.dropna(subset=["doc_id", *categories]).dropDuplicates(["doc_id"])
    last = F.col(categories[-1])
    number = {r[0]: r[1] for r in usable.groupBy((last > 0).alias("has")).count().collect()}
    share = F.when(last > 0, rows / 2 / number.get(True, 1)).otherwise(rows / 2 / number.get(False, 1))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1 << 20)) < share * (1 << 20))
    chosen = chosen.select(F.col("doc_id").alias("labelled_id"), *[F.col(c).cast("double").alias(f"is_{c}") for c in categories])
    return (docs.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).drop("labelled_id"))


def learn_chain(docs: DataFrame, labels: DataFrame, categories: list[str], rows: int = TRAINING_ROWS,
                features: int = FEATURES) -> Chain:
    """Fit a chain over 0/1 columns of ``labels``, in the order of ``categories``.

    Features are the words and beginnings that go most clearly with a category
    (chi-squared) in the training documents. Rows with a null label are left
    out; without any labelled document the chain finds nothing.
    """
    train = saved(training_documents(docs, labels, categories, rows), "toxicity-training")
    flags = [f"is_{c}" for c in categories]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, feature, names = feature_pairs(batch["text"])
            sums = [np.bincount(feature, minlength=len(names))]
            sums += [np.bincount(feature, batch[f].to_numpy()[owner], len(names)) for f in flags]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())]
                                             + [pa.array(s.astype(np.float64)) for s in sums], ["feature", "n", *flags])

    totals = train.agg(F.count("*"), *[F.sum(f) for f in flags]).first()
    if not totals[0]:
        return Chain(categories, {}, np.zeros((0, len(categories))), np.zeros((len(categories),) * 2),
                     np.full(len(categories), -40.0))
    counted = (train.mapInArrow(count, "feature string, n double, " + ", ".join(f"{f} double" for f in flags))
               .groupBy("feature").agg(*[F.sum(c).alias(c) for c in ("n", *flags)]))
    size = float(totals[0])
    chi2 = [F.coalesce(size * (F.col(f) * size - F.col("n") * t) ** 2
                       / F.nullif(F.col("n") * (size - F.col("n")) * F.lit(t * (size - t)), F.lit(0.0)), F.lit(0.0))
            for f, t in zip(flags, totals[1:])]
    best = (counted.withColumn("chi2", F.greatest(*chi2, F.lit(0.0))).where(F.col("chi2") >= LEAST_CHI2)
            .orderBy(F.desc("chi2"), "feature").limit(features).select("feature").collect())
    numbers = {r.feature: i for i, r in enumerate(best)}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, feature, _ = feature_pairs(batch["text"], numbers)
            own = np.split(feature.astype(np.int32), np.searchsorted(owner, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(own, pa.list_(pa.int32()))]
                                             + [batch[f] for f in flags], ["doc_id", "features", *flags])

    kind = train.schema["doc_id"].dataType.simpleString()
    table = train.mapInArrow(present, f"doc_id {kind}, features array<int>, " + ", ".join(f"{f} double" for f in flags))
    table = table.toPandas().sort_values("doc_id", kind="stable")
    x = np.zeros((len(table), len(numbers)), np.float32)
    for row, own in enumerate(table["features"]):
        x[row, own] = 1
    return Chain(categories, numbers, *fit_chain(x, table[flags].to_numpy()))


def batch_probabilities(texts: pa.Array, chain: Chain) -> np.ndarray:
    owner, feature, _ = feature_pairs(texts, chain.features)
    sums = np.stack([np.bincount(owner, chain.weights[feature, c], len(texts))
                     for c in range(len(chain.categories))], axis=1).astype(np.float64)
    return chain.probabilities(sums)


def classify(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, whether the last category applies, and a ``<category>_probability`` for each.

    One row for every row of ``docs``; null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)
    names = ["doc_id", chain.categories[-1], *[f"{c}_probability" for c in reversed(chain.categories)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch_probabilities(batch["text"], shared.value)[:, ::-1]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found[:, 0] >= threshold),
                                              *[pa.array(p.copy()) for p in found.T]], names)

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kinds = [rows.schema["doc_id"].dataType.simpleString(), "boolean", *["double"] * len(chain.categories)]
    return rows.mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))


def drop_flagged(docs: DataFrame, chain: Chain, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` to which the chain's last category does not apply."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch_probabilities(pc.fill_null(batch["text"], ""), shared.value)
            yield batch.filter(pa.array(found[:, -1] < threshold))

    return docs.mapInArrow(run, docs.schema)


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> Chain:
    """The chain over the labels table: low quality first, as junk text looks different, then toxicity."""
    graded = labels.select("doc_id", (F.col("quality") == 0).cast("int").alias("low_quality"), "toxic")
    return learn_chain(docs, graded, ["low_quality", "toxic"])


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from the labelled documents and classify the whole documents table."""
    docs = read_table(spark, folder, "documents")
    return classify(docs, toxicity_chain(docs, read_table(spark, folder, "labels")))
