"""How far the sources of each language differ in the terms they use.

Term counts become integer rates per thousand million terms. The divergence of
one rate from another is ``(p - q)^2 / q``, rounded down, so every figure is exact
and reruns agree to the last digit.

A source uses only some of its language's terms. Summed over all terms, the
divergence of two sources is what it would be if every term occurred in one of
them at most, which the spread of rates in each source tells, and a correction for
terms that both use. The corrections come from frequent-pattern trees: a term is
a path of its sources and their rates, terms with equal beginnings share
nodes, and each node is compared with each of its ancestors once, however many
terms pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators.common import rank_within
from jobscope.session import saved
from jobscope.sources.tables import read_table

LEAST_DOCUMENTS = 3      # of a language that hold a term, for the term to count
TOP_TERMS = 200          # listed for each source
SCALE = 1_000_000_000    # rates are counted in so many parts

# What each byte of a text becomes: letters lower case, all beyond ASCII unchanged, anything else a space.
TERM_BYTES = np.array([b if b > 127 else b | 32 if chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of some texts, and for each occurrence the number of its term and of its text."""
    validity, offsets, data = texts.buffers()
    plain = TERM_BYTES[np.frombuffer(data, np.uint8)] if data else np.zeros(0, np.uint8)
    texts = pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(plain), validity, offset=texts.offset)
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    term, text = coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    real = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[term]  # white space at an end leaves ''
    return coded.dictionary, term[real], text[real]


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences, and documents that have one.

    Each source also has a row without a term, so that it is known even where its texts are empty.
    """
    names = ["lang", "source", "term", "n", "docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, term, text = terms_of(batch["text"])
            groups = pd.MultiIndex.from_arrays([batch["lang"].to_pylist(), batch["source"].to_pylist()])
            group, known = groups.factorize()
            pairs, times = np.unique(text * len(terms) + term, return_counts=True)
            keys, at = np.unique(group[pairs // max(len(terms), 1)] * len(terms) + pairs % max(len(terms), 1),
                                 return_inverse=True)
            n, docs_with = np.bincount(at, times, len(keys)), np.bincount(at, minlength=len(keys))
            owner = np.concatenate([keys // max(len(terms), 1), np.arange(len(known))]).astype(np.int64)
            lang, source = (pa.array(known.get_level_values(i), pa.string()).take(pa.array(owner)) for i in (0, 1))
            word = pa.concat_arrays([terms.take(pa.array(keys % max(len(terms), 1))), pa.nulls(len(known), pa.string())])
            none = np.zeros(len(known), np.int64)
            yield pa.RecordBatch.from_arrays([lang, source, word, pa.array(np.concatenate([n.astype(np.int64), none])),
                                              pa.array(np.concatenate([docs_with, none]))], names)

    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return (rows.mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def rate(n: str, total: str, terms: str) -> str:
    """SQL for the rate of a term: its share of all occurrences, each term counted once more than it occurs."""
    return f"1 + cast({SCALE} as decimal(10, 0)) * ({n} + 1) div greatest({total} + {terms}, 1)"


def divergence(p: str, q: str) -> str:
    return f"(({p}) - ({q})) * (({p}) - ({q})) div ({q})"


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def pair_corrections(rows: pd.DataFrame) -> pd.DataFrame:
    """Corrections ``lang, source, other, value`` for terms that two sources both use.

    ``rows`` has one row for each term and source, ordered by source within a term: ``term`` (a
    number), ``depth`` (from 0), ``lang``, ``source``, ``p`` (the rate) and ``zero`` (the source's
    rate of terms it does not use). The tree is built one depth at a time.
    """
    above = np.full(rows["term"].max() + 1 if len(rows) else 0, -1)  # node that each term has reached
    levels, size = [], 0
    for _, level in rows.groupby("depth"):
        level = level.assign(parent=above[level["term"]])
        nodes = level.groupby(["parent", "lang", "source", "p", "zero"], sort=False)
        above[level["term"]] = size + nodes.ngroup().to_numpy()
        levels.append(nodes.size().reset_index(name="terms"))
        size += len(levels[-1])
    if not levels:
        return pd.DataFrame({"lang": [], "source": [], "other": [], "value": []})
    tree = pd.concat(levels, ignore_index=True)
    parent, source, p, zero, terms = (tree[c].to_numpy() for c in ("parent", "source", "p", "zero", "terms"))
    found, node, over = [], np.arange(size), parent
    while len(node := node[over >= 0]):
        over = over[over >= 0]
        for a, b in ((node, over), (over, node)):
            value = apart(p[a], p[b]) - apart(p[a], zero[b]) - apart(zero[a], p[b]) + apart(zero[a], zero[b])
            part = pd.DataFrame({"lang": tree["lang"].to_numpy()[a], "source": source[a], "other": source[b],
                                 "value": value * terms[node]})
            found.append(part.groupby(["lang", "source", "other"], as_index=False).sum())
        over = parent[over]
    return pd.concat(found).groupby(["lang", "source", "other"], as_index=False).sum() if found else tree.head(0).assign(
        other=0, value=0)[["lang", "source", "other", "value"]]


def shared_terms(used: DataFrame) -> DataFrame:
    """``lang, source, other, value``: corrections of every two sources, a tree for each batch of terms."""
    paths = used.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "p", "zero"))).alias("path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path = batch["path"]
            length = np.diff(path.offsets.to_numpy())
            items = path.flatten()
            term = np.repeat(np.arange(len(length)), length)
            lang, source = batch["lang"].dictionary_encode(), items.field("source").dictionary_encode()
            found = pair_corrections(pd.DataFrame({
                "term": term, "depth": np.arange(len(term)) - np.repeat(np.cumsum(length) - length, length),
                "lang": lang.indices.to_numpy()[term], "source": source.indices.to_numpy(),
                "p": items.field("p").to_numpy(), "zero": items.field("zero").to_numpy()}))
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(found["lang"], pa.int64())),
                 *[source.dictionary.take(pa.array(found[c], pa.int64())) for c in ("source", "other")],
                 pa.array(found["value"], pa.int64())], ["lang", "source", "other", "value"])

    return paths.select("lang", "path").mapInArrow(run, "lang string, source string, other string, value long")


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` compares a source with each other one of its language, over all terms; part ``term`` lists
    the terms that it uses more than the language does, the ``top_terms`` most telling ones. Terms are
    runs of letters and of characters beyond ASCII, A-Z in lower case, in at least ``least_documents``
    documents of the language. Ranks go by value, then by item.

    Null texts, languages and sources count as empty strings; each repeated row counts. A source without terms
    is compared like any other, and where a language has no terms at all, its values are 0. Other columns are ignored.
    """
    counts = saved(term_counts(docs), "term-counts")
    kept = (counts.where("term is not null").groupBy("lang", "term")
            .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents).drop("docs"))
    kept = saved(kept, "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    mine = counts.join(kept, ["lang", "term"])
    totals = mine.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left")
               .join(langs, "lang", "left").na.fill(0)
               .selectExpr("lang", "source", "terms", "lang_total", "total", f"{rate('0', 'total', 'terms')} as zero"))
    sources = saved(sources, "sources")
    used = saved(mine.join(sources, ["lang", "source"]).selectExpr(
        "lang", "source", "term", "zero", f"{rate('n', 'total', 'terms')} as p", f"{rate('lang_n', 'lang_total', 'terms')} as q"),
        "term-rates")

    telling = used.where("p > q").selectExpr("lang", "source", "'term' as part", "term as item", f"{divergence('p', 'q')} as value")
    order = [F.desc("value"), F.asc("item")]
    telling = rank_within(telling, ["lang", "source"], order, top_terms)

    spread = used.groupBy("lang", "source", "p", "zero").agg(F.count("*").alias("times"))
    other = sources.selectExpr("lang", "source as other", "zero as other_zero")
    unused = divergence("zero", "other_zero")
    parts = [
        sources.join(other, "lang").selectExpr("lang", "source", "other", f"terms * ({unused}) as value"),
        spread.join(other, "lang").selectExpr(
            "lang", "source", "other", f"times * ({divergence('p', 'other_zero')} - {unused}) as value"),
        spread.withColumnsRenamed({"source": "other", "p": "other_p", "zero": "other_zero"})
        .join(sources.select("lang", "source", "zero"), "lang").selectExpr(
            "lang", "source", "other", f"times * ({divergence('zero', 'other_p')} - {unused}) as value"),
        shared_terms(used)]
    pairs = parts[0]
    for part in parts[1:]:
        pairs = pairs.unionByName(part)
    pairs = (pairs.where("source != other").groupBy("lang", "source", F.col("other").alias("item"))
             .agg(F.sum(F.col("value").cast("decimal(20, 0)")).cast("long").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    return rank_within(pairs, ["lang", "source"], order, None).unionByName(telling)


def source_divergence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of the whole documents table."""
    return source_divergence(read_table(spark, folder, "documents"))
