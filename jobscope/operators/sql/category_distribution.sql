-- Count and percent of all active rows per value of each categorical field.
WITH a AS (SELECT * FROM jobs WHERE is_active), long AS (SELECT 'source' AS field, source AS value FROM a UNION ALL SELECT 'sector', sector FROM a UNION ALL SELECT 'location', location FROM a UNION ALL SELECT 'fonction', fonction FROM a UNION ALL SELECT 'experience', experience FROM a UNION ALL SELECT 'education_level', education_level FROM a UNION ALL SELECT 'contract_type', contract_type FROM a)
SELECT field, value, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM a) AS percent
FROM long WHERE value IS NOT NULL GROUP BY field, value
