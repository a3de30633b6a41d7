"""Report bundles and exports on the smallest tables."""

from pyspark.sql import functions as F

from jobscope.operators import postings as P
from jobscope.operators.profile import market_overview, numeric_profile
from jobscope.operators.quality import collection_alerts
from jobscope.operators.skills import skill_diversity
from jobscope.plans.reports import clean_and_profile, enrich_postings, standardized_for_trends
from jobscope.sources.tables import load_active


def test_profile_describes_the_deduplicated_postings(spark, sf0001, tmp_path):
    postings = load_active(spark, sf0001)
    reposted = postings.unionByName(postings.withColumn("id", F.col("id") + 10**9))
    manifest = {r.name: r.path for r in clean_and_profile(reposted, str(tmp_path / "report")).collect()}
    kept = enrich_postings(reposted).count()
    assert spark.read.json(manifest["overview"]).first().total_jobs == kept <= postings.count()
    assert market_overview(postings).first().total_jobs == postings.count()


def test_trend_columns(spark, sf0001):
    skills = standardized_for_trends(load_active(spark, sf0001)).select(F.explode("taxonomy_skills")).distinct().count()
    assert skills > 3


def test_statistics_use_the_skills_already_found(spark, sf0001, tmp_path):
    postings = load_active(spark, sf0001)
    P.search_skills(postings).write.parquet(str(tmp_path / "searched"))
    searched = spark.read.parquet(str(tmp_path / "searched"))
    for statistic in (numeric_profile, skill_diversity, collection_alerts, P.skill_posting_counts):
        found = statistic(searched)
        assert sorted(found.collect()) == sorted(statistic(postings).collect())
        assert "python" not in found._jdf.queryExecution().optimizedPlan().toString()  # no keyword is searched for again
