-- Most frequent locations, sectors and functions (15 each) and companies (20).
WITH a AS (SELECT * FROM jobs WHERE is_active),
long AS (SELECT 'location' AS field, location AS value FROM a UNION ALL SELECT 'sector', sector FROM a
         UNION ALL SELECT 'fonction', fonction FROM a UNION ALL SELECT 'company', company FROM a),
c AS (SELECT field, value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY field, value),
r AS (SELECT *, row_number() OVER (PARTITION BY field ORDER BY count DESC, value) AS rank FROM c)
SELECT field, CAST(rank AS INTEGER) AS rank, value, count FROM r
WHERE rank <= CASE field WHEN 'company' THEN 20 ELSE 15 END
