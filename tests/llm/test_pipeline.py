"""The corpus pipeline on the small tables: each stage's decisions take effect."""

from collections import Counter

import corpus_pipeline
from jobscope.session import saved
from jobscope.sources.tables import read_table


def test_stages(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = saved(stage(spark, docs, sf0001), "stage")
        assert out.columns == docs.columns
        kept[name] = Counter(r.doc_id for r in out.select("doc_id").collect())
        docs = out
    assert max(kept["near-duplicates"].values()) == 1
    assert set(kept["source mix"]) <= set(kept["near-duplicates"]) <= set(kept["exact dedup"]) <= set(kept["toxicity"])
    assert len(kept["near-duplicates"]) >= 0.5 * len(kept["toxicity"])


def test_whole_run(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    filled = Counter()
    for r in rows:
        filled[r.sequence_id] += r.length
    assert rows and max(filled.values()) <= 4096
