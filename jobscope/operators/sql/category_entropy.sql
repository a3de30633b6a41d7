-- Shannon entropy (natural log) of each categorical field's value counts.
WITH a AS (SELECT * FROM jobs WHERE is_active), long AS (SELECT 'source' AS field, source AS value FROM a UNION ALL SELECT 'sector', sector FROM a UNION ALL SELECT 'location', location FROM a UNION ALL SELECT 'fonction', fonction FROM a UNION ALL SELECT 'experience', experience FROM a UNION ALL SELECT 'education_level', education_level FROM a UNION ALL SELECT 'contract_type', contract_type FROM a),
c AS (SELECT field, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY field, value),
p AS (SELECT field, n * 1.0 / sum(n) OVER (PARTITION BY field) AS p FROM c)
SELECT field, -sum(p * ln(p)) + 0.0 AS entropy FROM p GROUP BY field
