"""Composite jobs: enrichment and the report bundles.

Each report computes a named set of result tables from one input that is
written once (so the many analyses read a stored table instead of
recomputing the cleaning), and exports them with :func:`export_results`.
The job functions return the export manifest: one row per result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope import rules
from jobscope.functions import keywords as kw
from jobscope.functions import parsing as ps
from jobscope.functions import text as tx
from jobscope.operators import (findings, postings as P, profile, quality, salary, skills, trends)
from jobscope.operators.common import top_k, top_values
from jobscope.session import new_run_dir
from jobscope.sources.sinks import export_results
from jobscope.sources.tables import load_active, table_path, try_read
from jobscope.operators.ingest import union_sources


def enrich_postings(postings: DataFrame, top_n_skills: int = 20) -> DataFrame:
    """Cleaned text, date, salary, category, skill, text-size and city
    features; the top-skill flags are chosen before deduplication and the
    medians for imputation after it. Skills are found in the text as stored,
    since cleaning would break names like ``ci/cd``."""
    top = top_k(P.skill_posting_counts(postings), [F.desc("postings"), F.asc("skill")], top_n_skills).collect()
    base = P.clean_text_fields(P.with_skills(postings).drop(P.SKILLS_FOUND), keep_other_columns=True)
    base = base.withColumns(P.date_columns("date_posted"))
    base = base.withColumns(P.salary_columns("salary"))
    cats = P.category_columns()
    if "company_type" not in postings.columns:
        cats.pop("company_size_category")
    base = base.withColumns(cats)
    base = base.withColumns({"has_" + row["skill"].replace(" ", "_"): F.array_contains("skills", row["skill"])
                             for row in top})
    base = base.withColumns(P.text_and_city_columns())
    deduped = P.dedupe_postings(base)
    return P.impute_missing(deduped)


def standardized_for_trends(postings: DataFrame) -> DataFrame:
    """Trend preset: plain-cleaned text columns, numbers from salary text,
    standardized experience and city, classified sector, taxonomy skills."""
    low, high, _ = ps.first_two_numbers("salary")
    return postings.select(
        "*",
        tx.plain_text("title").alias("title_clean"), tx.plain_text("description").alias("description_clean"),
        low.alias("salary_low"), high.alias("salary_high"),
        kw.lookup_or_keep("experience", rules.EXPERIENCE_LEVELS).alias("experience_standardized"),
        kw.lookup_or_keep("location", rules.CITY_ALIASES).alias("location_standardized"),
        P.sector_label().alias("sector_classified"),
        F.transform(kw.taxonomy_skills(tx.plain_text("description")), lambda found: found["skill"]).alias("taxonomy_skills"))


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("errorifexists").parquet(path)
    return frame.sparkSession.read.parquet(path)


def clean_and_profile(postings: DataFrame, out_dir: str) -> DataFrame:
    """Enrich and deduplicate postings, run the profile analyses, export them."""
    searched = _stored(P.search_skills(postings), f"{out_dir}/_searched")
    enriched = _stored(enrich_postings(searched), f"{out_dir}/_enriched")
    # statistics read the postings that deduplication kept, before missing values were filled
    with_skills = _stored(searched.join(enriched.select("id"), "id", "left_semi"), f"{out_dir}/_input")
    raw = with_skills.drop(P.SKILLS_FOUND)
    results = {
        "overview": profile.market_overview(raw),
        "date_coverage": profile.date_coverage(raw),
        "distributions": profile.category_distribution(raw),
        "category_profile": profile.category_profile(raw),
        "entropy": profile.category_entropy(raw),
        "numeric_profile": profile.numeric_profile(with_skills),
        "correlations": profile.correlation_matrix(with_skills),
        "strong_correlations": profile.strong_correlations(with_skills),
        "daily_postings": trends.daily_postings(raw),
        "trend_direction": trends.trend_direction(raw),
        "weekly_sector_growth": trends.weekly_sector_growth(raw),
        "skill_demand": skills.skill_demand(with_skills),
        "skills_per_sector": skills.top_skills_per_sector(with_skills),
        "skill_diversity": skills.skill_diversity(with_skills),
        "major_cities": profile.major_city_profile(raw),
        "salary_by_group": salary.salary_by_group(raw),
        "top_paying_sectors": salary.top_paying_sectors(raw),
        "maturity": profile.market_maturity(with_skills),
        "competition": profile.competition_level(raw),
        "role_competitiveness": profile.role_competitiveness(raw),
        "share_lift": trends.sector_share_lift(raw),
        "alerts": quality.collection_alerts(with_skills),
        "completeness": quality.column_completeness(raw),
    }
    return export_results(results, out_dir)


def trend_report(postings: DataFrame, out_dir: str) -> DataFrame:
    """Skill, sector, salary, location and emerging-function trends with
    headline findings and the growth outlook."""
    std = _stored(standardized_for_trends(postings), f"{out_dir}/_standardized")
    results = {
        "skill_trends": skills.top_taxonomy_skills(std, 20),
        "skill_categories": skills.skill_category_demand(std),
        "sector_growth": trends.sector_growth(std),
        "sector_time_series": trends.sector_time_series(std),
        "salary_box": salary.salary_box_summary(std),
        "monthly_salary": salary.monthly_salary_trend(std),
        "salary_by_group": salary.salary_by_group(std),
        "location_trends": profile.location_profile(std),
        "emerging_functions": trends.emerging_functions(std),
        "headline_findings": findings.headline_findings(std),
        "growth_outlook": findings.growth_outlook(std),
    }
    return export_results(results, out_dir)


def batch_eda_report(postings: DataFrame, out_dir: str, projection_terms: int = 500) -> DataFrame:
    """Clean, impute, tier salaries, profile distributions and text, project
    TF-IDF to two dimensions, write a quality report."""
    from jobscope.operators.clustering import build_topic_features, pca_projection

    prepared = postings.withColumns({
        "description": tx.plain_text("description"), "title": tx.plain_text("title"),
        "location": F.coalesce("location", F.lit("Unknown")), "experience": F.coalesce("experience", F.lit("Not Specified")),
        "sector": F.coalesce("sector", F.lit("Other")),
    }).withColumn("salary_tier", ps.salary_tier("salary_min"))
    prepared = _stored(prepared, f"{out_dir}/_prepared")
    features = build_topic_features(postings, f"{out_dir}/_features", max_features=projection_terms)
    results = {
        "distributions": profile.category_distribution(prepared, profile.CATEGORY_FIELDS + ["salary_tier"]),
        "top_companies": top_values(prepared, "company", 20),
        "text_statistics": profile.text_statistics(prepared),
        "term_frequencies": profile.term_frequencies(prepared),
        "projection": pca_projection(features),
        "completeness": quality.column_completeness(postings),  # before missing values were filled
        "complete_records": quality.complete_records(postings),
        "quality_score": quality.quality_score(postings),
    }
    return export_results(results, out_dir)


def topic_report(postings: DataFrame, out_dir: str, algorithm: str = "kmeans", k: int = 5) -> DataFrame:
    """Corpus, TF-IDF, scaling, k-means or DBSCAN, then keywords, profiles,
    projection and summary."""
    from jobscope.operators import clustering as C

    features = C.build_topic_features(postings, f"{out_dir}/_features")
    if algorithm == "dbscan":
        labels = C.dbscan_clusters(C.sparse_points(features), len(features.model.terms), f"{out_dir}/_dbscan")
    else:
        labels = C.kmeans_clusters(features, k=k)
    labels = _stored(labels, f"{out_dir}/_labels")
    results = {
        "labels": labels,
        "keywords": C.cluster_keywords(features.result, labels),
        "profiles": C.cluster_profiles(labels, postings),
        "projection": C.pca_projection(features),
        "summary": C.cluster_summary(labels, postings, len(features.model.terms)),
    }
    return export_results(results, out_dir)


def dashboard_summary(postings: DataFrame, out_dir: str, sources=("All Sources", "board", "classified")) -> DataFrame:
    """The dashboard's figures for each source choice: overview counts,
    distributions, top lists, salary and text statistics, crosstab."""
    base = _stored(postings, f"{out_dir}/_input")
    results = {}
    for choice in sources:
        rows = base if choice == "All Sources" else base.where(F.col("source") == choice)
        tag = choice.lower().replace(" ", "_")
        results[f"{tag}_overview"] = profile.market_overview(rows)
        results[f"{tag}_coverage"] = profile.date_coverage(rows)
        results[f"{tag}_distributions"] = profile.category_distribution(rows)
        results[f"{tag}_top"] = profile.top_categories(rows)
        results[f"{tag}_salary"] = profile.numeric_profile(rows, ("salary_avg",))
        results[f"{tag}_text"] = profile.text_statistics(rows)
        results[f"{tag}_crosstab"] = profile.sector_location_crosstab(rows)
        results[f"{tag}_completeness"] = quality.column_completeness(rows)
    return export_results(results, out_dir)


def legacy_analysis(board: DataFrame | None, classified: DataFrame | None, out_dir: str) -> DataFrame:
    """Two-site legacy analysis: union, date parsing and ASCII cleaning, then
    distributions, time series and word frequencies."""
    both = union_sources(board, classified)
    prepared = both.select(
        "*",
        ps.parse_posting_date(F.coalesce("pub_start", "date_posted")).alias("posted"),
        tx.ascii_text(F.coalesce("mission_desc", "description")).alias("text_ascii"),
        tx.ascii_text("title").alias("title_ascii"))
    prepared = _stored(prepared, f"{out_dir}/_prepared")
    fields = ["source", "sector", "fonction", "contract_type"]
    results = {
        "distributions": profile.category_distribution(prepared, fields),
        "top_sectors": top_values(prepared, "sector", 15),
        "daily_postings": trends.daily_postings(prepared, "posted"),
        "monthly_by_sector": prepared.where(F.col("posted").isNotNull() & F.col("sector").isNotNull())
        .groupBy(F.trunc("posted", "month").alias("month"), "sector").agg(F.count(F.lit(1)).alias("count")),
        "word_frequencies": profile.term_frequencies(prepared, col="text_ascii"),
    }
    return export_results(results, out_dir)


# --- runnable jobs ------------------------------------------------------------

def enrich_postings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_postings(load_active(spark, base_dir))


def clean_and_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_and_profile(load_active(spark, base_dir), new_run_dir(spark, "profile_report"))


def trend_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend_report(load_active(spark, base_dir), new_run_dir(spark, "trend_report"))


def batch_eda_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return batch_eda_report(load_active(spark, base_dir), new_run_dir(spark, "eda_report"))


def topic_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic_report(load_active(spark, base_dir), new_run_dir(spark, "topic_report"))


def dashboard_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard_summary(load_active(spark, base_dir), new_run_dir(spark, "dashboard"))


def legacy_analysis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return legacy_analysis(try_read(spark, table_path(base_dir, "board_archive")),
                           try_read(spark, table_path(base_dir, "classified_archive")),
                           new_run_dir(spark, "legacy_analysis"))


def export_results_job(spark: SparkSession, base_dir: str) -> DataFrame:
    jobs = load_active(spark, base_dir)
    return export_results({"overview": profile.market_overview(jobs),
                           "distributions": profile.category_distribution(jobs)},
                          new_run_dir(spark, "export"))
