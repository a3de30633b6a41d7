"""Text cleaning and fingerprints against a plain-Python version on real rows."""

import hashlib
import os
import re
import unicodedata

from compare import DATA_DIR
from jobscope.operators.postings import clean_text_fields_job, text_variants_job


def clean(text):
    text = unicodedata.normalize("NFKD", text or "")
    text = re.sub(r"\s+", " ", text).strip()
    return re.sub(r"[^\w\s.,;:!?\-()]", "", text)


def ascii_form(text):
    text = re.sub(r"[^a-zA-Z\s]", "", (text or "").lower())
    return re.sub(r"\s+", " ", text).strip()


def plain_form(text):
    text = re.sub(r"<[^>]+>", " ", (text or "").lower())
    text = re.sub(r"[^\w\s]", " ", text)
    return re.sub(r"\s+", " ", text).strip()


def topic_form(text):
    text = (text or "").lower()
    text = re.sub(r"\S*@\S*", "", text)
    text = re.sub(r"http\S*", "", text)
    text = re.sub(r"\b\d+\b", "", text)
    text = re.sub(r"[^\w\s+\-]", " ", text)
    return re.sub(r"\s+", " ", text).strip()


def test_cleaned_fields_and_variants(spark):
    path = os.path.join(DATA_DIR, "odd")
    raw = {r["id"]: r for r in spark.read.parquet(os.path.join(path, "jobs.parquet")).where("is_active").collect()}
    for r in clean_text_fields_job(spark, path).collect():
        for f in ("title", "description", "company", "location"):
            want = clean(raw[r["id"]][f])
            assert r[f] == (want if len(want) >= 3 else ""), (r["id"], f)
    for r in text_variants_job(spark, path).collect():
        d = raw[r["id"]]["description"]
        assert r["normalized"] == clean(d)
        assert r["ascii"] == ascii_form(d)
        assert r["plain"] == plain_form(d)
        assert r["topic"] == topic_form(d), r["id"]
