-- Monthly counts per sector and Monday-start weekly counts for the five largest sectors.
WITH a AS (SELECT * FROM jobs WHERE is_active AND date_posted IS NOT NULL),
top AS (SELECT sector FROM a WHERE sector IS NOT NULL GROUP BY sector ORDER BY count(*) DESC, sector LIMIT 5)
SELECT 'month' AS grain, CAST(date_trunc('month', date_posted) AS DATE) AS period_start, sector, count(*) AS count
FROM a WHERE sector IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'week', CAST(date_trunc('week', date_posted) AS DATE), sector, count(*) FROM a WHERE sector IN (SELECT sector FROM top) GROUP BY 2, 3
