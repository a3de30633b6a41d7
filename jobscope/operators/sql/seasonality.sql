-- Counts by weekday (Monday 0) and month with peak and trough.
WITH a AS (SELECT date_posted FROM jobs WHERE is_active AND date_posted IS NOT NULL),
long AS (SELECT 'weekday' AS kind, CAST(isodow(date_posted) - 1 AS INTEGER) AS period FROM a
         UNION ALL SELECT 'month', CAST(month(date_posted) AS INTEGER) FROM a),
c AS (SELECT kind, period, count(*) AS count FROM long GROUP BY kind, period)
SELECT kind, period, count,
  row_number() OVER (PARTITION BY kind ORDER BY count DESC, period) = 1 AS is_peak,
  row_number() OVER (PARTITION BY kind ORDER BY count, period) = 1 AS is_trough FROM c
