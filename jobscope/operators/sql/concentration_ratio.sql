-- Share of each field's non-null rows held by its three most frequent values.
WITH a AS (SELECT * FROM jobs WHERE is_active),
long AS (SELECT 'source' AS field, source AS value FROM a UNION ALL SELECT 'sector', sector FROM a UNION ALL SELECT 'location', location FROM a UNION ALL SELECT 'fonction', fonction FROM a UNION ALL SELECT 'experience', experience FROM a UNION ALL SELECT 'education_level', education_level FROM a UNION ALL SELECT 'contract_type', contract_type FROM a UNION ALL SELECT 'company', company FROM a),
c AS (SELECT field, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY field, value),
r AS (SELECT *, sum(n) OVER (PARTITION BY field) AS nn, row_number() OVER (PARTITION BY field ORDER BY n DESC, value) AS rk FROM c)
SELECT field, sum(n) * 1.0 / max(nn) AS top3_share FROM r WHERE rk <= 3 GROUP BY field
