-- First and last posting date, span, whole days since the last scrape at 2026-06-02.
SELECT min(date_posted) AS first_posted, max(date_posted) AS last_posted,
  CAST(max(date_posted) - min(date_posted) AS INTEGER) AS span_days,
  CAST(floor(epoch(TIMESTAMP '2026-06-02 00:00:00' - max(date_scraped)) / 86400.0) AS BIGINT) AS days_since_last_scrape
FROM jobs WHERE is_active
