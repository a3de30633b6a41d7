-- Share of all active rows held by the ten most frequent companies.
WITH c AS (SELECT company, count(*) AS n FROM jobs WHERE is_active AND company IS NOT NULL GROUP BY company),
t AS (SELECT coalesce(sum(n), 0) AS top FROM (SELECT n FROM c ORDER BY n DESC LIMIT 10)),
s AS (SELECT top * 1.0 / (SELECT count(*) FROM jobs WHERE is_active) AS company_concentration FROM t)
SELECT company_concentration, CASE WHEN company_concentration > 0.5 THEN 'high' WHEN company_concentration > 0.3 THEN 'medium' ELSE 'low' END AS market_concentration FROM s
