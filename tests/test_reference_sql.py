"""Each job with reference SQL returns the same rows as that SQL run in DuckDB."""

import importlib
import os

import duckdb
import pytest

from compare import assert_same_rows
from jobscope.operators.reference_sql import reference_sql, reference_sql_names

MODULES = ["jobscope.operators.postings", "jobscope.operators.profile", "jobscope.operators.salary",
           "jobscope.operators.skills", "jobscope.operators.trends", "jobscope.operators.quality",
           "jobscope.operators.records", "jobscope.operators.ingest", "jobscope.operators.findings"]
TABLES = ["jobs", "scraped_records", "web_pages", "board_archive", "classified_archive", "category_codes"]


def job_function(name):
    for mod in MODULES:
        fn = getattr(importlib.import_module(mod), f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


def duck_over(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


# sf0.01, and a small copy of the tables with NULLs, repeated rows and repeated keys
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, folder, name):
    from compare import DATA_DIR
    path = os.path.join(DATA_DIR, folder)
    result = job_function(name)(spark, path)
    duck = duck_over(path)
    expected = duck.execute(reference_sql(name))
    expected_cols = [d[0] for d in expected.description]
    expected_rows = expected.fetchall()
    assert result.columns == expected_cols
    assert_same_rows([tuple(r) for r in result.collect()], expected_rows, result.columns)
