"""Enriched postings: skills agree with their flags, and no posting is lost or doubled."""

from pyspark.sql import functions as F

from jobscope.plans.reports import enrich_postings
from jobscope.sources.tables import load_active


def test_flags_agree_with_skills(spark, sf0001):
    # made-up descriptions, one with a skill name that cleaning would break
    postings = load_active(spark, sf0001).limit(3).withColumns({
        "id": F.monotonically_increasing_id(), "title": F.monotonically_increasing_id().cast("string"),
        "description": F.lit("Python et CI/CD, SQL")})
    rows = enrich_postings(postings).collect()
    assert len(rows) == 3
    for row in rows:
        flags = {name for name, value in row.asDict().items() if name.startswith("has_") and value}
        assert "ci/cd" in row["skills"]
        assert flags == {"has_" + skill.replace(" ", "_") for skill in row["skills"]}
