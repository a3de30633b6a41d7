"""Exact deduplication against a dictionary of normalised texts."""

import hashlib
import re

from jobscope.llm.exact_dedup import drop_copies, mark_copies


def groups(rows):
    found = {}
    for r in rows:
        found.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    return found


def test_marks_match_brute_force(odd_docs):
    rows = odd_docs.collect()
    marked = mark_copies(odd_docs).collect()
    assert len(marked) == len(rows)
    expected = {(i, hashlib.sha256(t.encode()).hexdigest()): (min(ids), len(ids))
                for t, ids in groups(rows).items() for i in ids}
    assert {(r.doc_id, r.text_sha256): (r.keep_id, r.group_size) for r in marked} == expected
    kept = [r for r in marked if r.kept]
    assert len(kept) == len(groups(rows)) and all(r.doc_id == r.keep_id for r in kept)


def test_dropping_keeps_one_whole_row_for_each_text(odd_docs):
    out = drop_copies(odd_docs)
    assert out.columns == odd_docs.columns
    left = out.collect()
    assert sorted(r.doc_id for r in left) == sorted(min(ids) for ids in groups(odd_docs.collect()).values())
    assert {tuple(r) for r in left} <= {tuple(r) for r in odd_docs.collect()}


def test_empty_table(odd_docs):
    none = odd_docs.where("false")
    assert mark_copies(none).count() == 0 and drop_copies(none).count() == 0
