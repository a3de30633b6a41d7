-- One active posting per exact (title, company, url): undated first (greatest id), else earliest date (greatest id).
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY title, company, url ORDER BY date_posted IS NOT NULL, date_posted, id DESC) AS rk
  FROM jobs WHERE is_active) WHERE rk = 1
