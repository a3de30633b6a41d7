-- Functions with the largest growth over their previous observed month, in the latest month.
WITH m AS (SELECT fonction, CAST(date_trunc('month', date_posted) AS DATE) AS month, count(*) AS count
           FROM jobs WHERE is_active AND date_posted IS NOT NULL AND fonction IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, count * 1.0 / lag(count) OVER (PARTITION BY fonction ORDER BY month) - 1.0 AS growth FROM m),
cur AS (SELECT * FROM g WHERE month = (SELECT max(month) FROM m))
SELECT CAST(row_number() OVER (ORDER BY growth DESC NULLS LAST, fonction) AS INTEGER) AS rank, month, fonction, count, growth
FROM cur ORDER BY growth DESC NULLS LAST, fonction LIMIT 10
