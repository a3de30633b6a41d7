"""Skill demand over active postings.

Skills are found per posting as an array of the keywords the lower-cased
description contains (each skill at most once, in list order, computed in the
JVM), exploded, and counted with one ``groupBy``. Top lists are taken from
the aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope import rules
from jobscope.functions import keywords as kw
from jobscope.functions import text as tx
from jobscope.operators.common import rank_within, top_k, top_values, with_scalars
from jobscope.operators.postings import found_skills, skill_posting_counts
from jobscope.sources.tables import load_active


def skill_demand(postings: DataFrame, k: int = 20, skills=None) -> DataFrame:
    """The ``k`` skills mentioned by the most postings."""
    counts = skill_posting_counts(postings, skills)
    return top_k(counts, [F.desc("postings"), F.asc("skill")], k).select(
        F.col("rank").cast("int"), "skill", "postings")


def skill_diversity(postings: DataFrame, skills=None) -> DataFrame:
    """Distinct skills, distinct skills per mention, mean skills per posting."""
    found = postings.select(found_skills(postings, skills).alias("s"))
    per_posting = found.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("s")).alias("mentions"))
    distinct = found.select(F.explode("s").alias("skill")).agg(F.count_distinct("skill").alias("distinct_skills"))
    return with_scalars(distinct, per_posting).select(
        "distinct_skills", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
        F.try_divide(F.col("distinct_skills").cast("double"), F.col("mentions")).alias("diversity_ratio"),
        F.try_divide(F.coalesce("mentions", F.lit(0)).cast("double"), F.col("rows")).alias("mean_skills_per_posting"))


def taxonomy_mentions(postings: DataFrame, taxonomy=None) -> DataFrame:
    """One row per posting and taxonomy skill found in its plain description."""
    found = kw.taxonomy_skills(tx.plain_text("description"), taxonomy)
    return postings.select(F.inline(found))


def skill_category_demand(postings: DataFrame, taxonomy=None) -> DataFrame:
    """Mentions per taxonomy category, categories without mentions as 0."""
    taxonomy = taxonomy or rules.SKILL_TAXONOMY
    counts = taxonomy_mentions(postings, taxonomy).groupBy("category").agg(F.count(F.lit(1)).alias("mentions"))
    spark = postings.sparkSession
    cats = spark.createDataFrame([(c,) for c, _ in taxonomy], "category string")
    return (cats.join(counts, "category", "left")
            .select("category", F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions")))


def top_taxonomy_skills(postings: DataFrame, k: int, taxonomy=None) -> DataFrame:
    """``(rank, skill, postings)``: taxonomy skills found in the most postings."""
    counts = taxonomy_mentions(postings, taxonomy).groupBy("skill").agg(F.count(F.lit(1)).alias("postings"))
    return top_k(counts, [F.desc("postings"), F.asc("skill")], k)


def top_skills_per_sector(postings: DataFrame, n_sectors: int = 5, k: int = 10, skills=None) -> DataFrame:
    """The ``k`` most demanded skills within each of the ``n_sectors`` largest sectors.

    The sector list is bounded, so it is broadcast into a semi-join before the
    skill rows are exploded; counts are ranked per sector after aggregation.
    """
    top = top_values(postings, "sector", n_sectors).select("sector")
    rows = postings.join(F.broadcast(top), "sector", "left_semi")
    found = rows.select("sector", F.explode(found_skills(postings, skills)).alias("skill"))
    counts = found.groupBy("sector", "skill").agg(F.count(F.lit(1)).alias("postings"))
    return rank_within(counts, ["sector"], [F.desc("postings"), F.asc("skill")], k).select(
        "sector", F.col("rank").cast("int"), "skill", "postings")


def skill_tables(postings: DataFrame, skills=None, taxonomy=None) -> tuple[DataFrame, DataFrame]:
    """``(skills, job_skills)``: every found default skill with its category
    (from the taxonomy, else NULL) and posting count, and the posting-skill
    bridge with relevance 1.0."""
    taxonomy = taxonomy or rules.SKILL_TAXONOMY
    bridge = postings.select(F.col("id").alias("job_id"),
                             F.explode(found_skills(postings, skills)).alias("skill_name"))
    bridge = bridge.withColumn("relevance_score", F.lit(1.0))
    cat_map = {}
    for category, names in taxonomy:
        for name in names:
            cat_map.setdefault(name, category)
    mapping = F.create_map(*[x for k, v in cat_map.items() for x in (F.lit(k), F.lit(v))])
    table = (bridge.groupBy("skill_name").agg(F.count(F.lit(1)).alias("frequency"))
             .select("skill_name", F.try_element_at(mapping, F.col("skill_name")).alias("category"), "frequency"))
    return table, bridge


def write_skill_tables(postings: DataFrame, out_dir: str, skills=None) -> DataFrame:
    """Write the skills table and the bridge under ``out_dir``; return the skills table."""
    table, bridge = skill_tables(postings, skills)
    bridge.write.mode("errorifexists").parquet(f"{out_dir}/job_skills")
    table.write.mode("errorifexists").parquet(f"{out_dir}/skills")
    return postings.sparkSession.read.parquet(f"{out_dir}/skills")


# --- runnable jobs ------------------------------------------------------------

def skill_demand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return skill_demand(load_active(spark, base_dir, columns=["description"]))


def skill_diversity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return skill_diversity(load_active(spark, base_dir, columns=["description"]))


def skill_category_demand_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return skill_category_demand(load_active(spark, base_dir, columns=["description"]))


def top_skills_per_sector_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_skills_per_sector(load_active(spark, base_dir, columns=["sector", "description"]))


def skill_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from jobscope.session import new_run_dir
    from jobscope.sources.tables import read_table
    jobs = read_table(spark, base_dir, "jobs").select("id", "description")
    return write_skill_tables(jobs, new_run_dir(spark, "skill_tables"))
