-- Headline counts of active postings at 2026-06-02.
SELECT count(*) AS total_jobs, count(DISTINCT company) AS unique_companies, count(DISTINCT sector) AS unique_sectors,
  count(DISTINCT location) AS unique_locations,
  count(*) FILTER (WHERE date_scraped >= TIMESTAMP '2026-05-26 00:00:00') AS recent_jobs
FROM jobs WHERE is_active
