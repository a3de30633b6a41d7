-- Days since posting at 2026-06-02, month, weekday (Monday 0) and quarter.
SELECT id, CAST(DATE '2026-06-02' - date_posted AS INTEGER) AS days_since_posted,
  CAST(month(date_posted) AS INTEGER) AS month, CAST(isodow(date_posted) - 1 AS INTEGER) AS weekday,
  CAST(quarter(date_posted) AS INTEGER) AS quarter
FROM jobs WHERE is_active
