-- Distinct values and the five most frequent values per categorical field.
WITH a AS (SELECT * FROM jobs WHERE is_active), long AS (SELECT 'source' AS field, source AS value FROM a UNION ALL SELECT 'sector', sector FROM a UNION ALL SELECT 'location', location FROM a UNION ALL SELECT 'fonction', fonction FROM a UNION ALL SELECT 'experience', experience FROM a UNION ALL SELECT 'education_level', education_level FROM a UNION ALL SELECT 'contract_type', contract_type FROM a),
c AS (SELECT field, value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY field, value),
r AS (SELECT *, count(*) OVER (PARTITION BY field) AS distinct_values,
        row_number() OVER (PARTITION BY field ORDER BY count DESC, value) AS rank FROM c)
SELECT field, distinct_values, CAST(rank AS INTEGER) AS rank, value, count FROM r WHERE rank <= 5
