"""jobscope: job-posting analytics on Apache Spark.

The package turns stored web pages of two job sites into a table of postings,
keeps that table up to date (batch or Structured Streaming), and computes
labour-market statistics, trends, data-quality figures and text topics over it.

Layout:

- ``functions``: column expressions (text cleaning, salary and date parsing,
  keyword rules, skills) that stay inside the JVM wherever Spark can express them.
- ``sources``: table access, HTML extraction from fetched pages, result sinks.
- ``operators``: DataFrame-in, DataFrame-out jobs (profiles, salaries, skills,
  trends, quality, ingest, features, clustering).
- ``plans``: composite jobs that chain operators into reports.
- ``streaming``: the incremental ingest job.
"""

__version__ = "0.1.0"
