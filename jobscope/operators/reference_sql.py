"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file in ``sql/`` is named after the job it describes and reads the
tables as views under their own names (``jobs``, ``scraped_records``, ...).
The tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib.resources import files


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name``."""
    return (files("jobscope.operators") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in (files("jobscope.operators") / "sql").iterdir() if p.name.endswith(".sql"))
