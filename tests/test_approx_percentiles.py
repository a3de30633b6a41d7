"""Approximate salary percentiles stay within the stated rank error of exact ranks."""

import math
import os

import duckdb

from compare import DATA_DIR
from jobscope.operators.reference_sql import reference_sql
from jobscope.operators.salary import approx_salary_percentiles_job


def test_rank_error(spark):
    path = os.path.join(DATA_DIR, "sf0.01")
    got = {r["sector"]: r for r in approx_salary_percentiles_job(spark, path).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW jobs AS SELECT * FROM read_parquet('{path}/jobs.parquet')")
    salaries = con.execute(reference_sql("salary_features").replace(
        "SELECT id, lo AS", "SELECT sector, salary_avg, id, lo AS").replace("FROM salaried", "FROM salaried WHERE salary_avg IS NOT NULL AND sector IS NOT NULL")).fetchall()
    groups = {}
    for row in salaries:
        groups.setdefault(row[0], []).append(row[1])
    assert set(groups) == set(got)
    for sector, values in groups.items():
        values.sort()
        n = len(values)
        assert got[sector]["n"] == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.95, "p95")]:
            v = got[sector][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{sector} {col} {v} is not a salary of the group"
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1
