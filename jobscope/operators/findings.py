"""Headline findings and the growth outlook, as small result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators.common import top_values
from jobscope.operators.skills import top_taxonomy_skills
from jobscope.operators.trends import sector_growth
from jobscope.sources.tables import load_active


def headline_findings(postings: DataFrame) -> DataFrame:
    """Five rows ``(finding, subject, value)``: posting count, top sector, top
    location, mean minimum salary and top taxonomy skill."""
    total = postings.agg(F.lit("total_postings").alias("finding"), F.lit(None).cast("string").alias("subject"),
                         F.count(F.lit(1)).cast("double").alias("value"))
    mean_min = postings.agg(F.lit("mean_salary_min").alias("finding"), F.lit(None).cast("string").alias("subject"),
                            F.avg("salary_min").alias("value"))
    sector = top_values(postings, "sector", 1).select(
        F.lit("top_sector").alias("finding"), F.col("sector").alias("subject"), F.col("count").cast("double").alias("value"))
    location = top_values(postings, "location", 1).select(
        F.lit("top_location").alias("finding"), F.col("location").alias("subject"), F.col("count").cast("double").alias("value"))
    skill = top_taxonomy_skills(postings, 1).select(
        F.lit("top_skill").alias("finding"), F.col("skill").alias("subject"), F.col("postings").cast("double").alias("value"))
    found = total.unionByName(sector).unionByName(location).unionByName(mean_min).unionByName(skill)
    # a finding without any value, such as no sector at all, still gets its row
    names = F.array(*[F.lit(n) for n in ("total_postings", "top_sector", "top_location", "mean_salary_min", "top_skill")])
    every = postings.agg(F.explode(names).alias("finding"))
    return every.join(found, "finding", "left").select("finding", "subject", "value")


def growth_outlook(postings: DataFrame, n_sectors: int = 3, n_skills: int = 5) -> DataFrame:
    """The fastest-growing classified sectors and the most demanded taxonomy
    skills, as ``(kind, rank, name, value)``. No forecast is made."""
    sectors = (sector_growth(postings).where(F.col("emerging_rank") <= n_sectors)
               .select(F.lit("sector").alias("kind"), F.col("emerging_rank").cast("int").alias("rank"),
                       F.col("sector").alias("name"), F.col("growth_pct").alias("value")))
    skills = top_taxonomy_skills(postings, n_skills).select(
        F.lit("skill").alias("kind"), F.col("rank").cast("int"), F.col("skill").alias("name"),
        F.col("postings").cast("double").alias("value"))
    return sectors.unionByName(skills)


def headline_findings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return headline_findings(load_active(spark, base_dir, columns=["sector", "location", "salary_min", "description"]))


def growth_outlook_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return growth_outlook(load_active(spark, base_dir, columns=["description", "title", "sector", "date_scraped"]))
