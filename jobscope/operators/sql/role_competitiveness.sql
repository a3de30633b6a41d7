-- Ten rarest and ten commonest job functions.
WITH c AS (SELECT fonction, count(*) AS count FROM jobs WHERE is_active AND fonction IS NOT NULL GROUP BY fonction),
r AS (SELECT *, row_number() OVER (ORDER BY count, fonction) AS a, row_number() OVER (ORDER BY count DESC, fonction) AS b FROM c)
SELECT 'most_competitive' AS list, CAST(a AS INTEGER) AS rank, fonction, count FROM r WHERE a <= 10
UNION ALL SELECT 'least_competitive', CAST(b AS INTEGER), fonction, count FROM r WHERE b <= 10
