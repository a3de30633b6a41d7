-- Per column of active postings: type, NULL count, percent missing and complete, grade.
WITH a AS (SELECT * FROM jobs WHERE is_active), n AS (SELECT count(*) AS rows FROM a),
c AS (
  SELECT 'id' AS "column", 'bigint' AS data_type, count(*) FILTER (WHERE id IS NULL) AS null_count FROM a
  UNION ALL SELECT 'job_hash' AS "column", 'string' AS data_type, count(*) FILTER (WHERE job_hash IS NULL) AS null_count FROM a
  UNION ALL SELECT 'source' AS "column", 'string' AS data_type, count(*) FILTER (WHERE source IS NULL) AS null_count FROM a
  UNION ALL SELECT 'title' AS "column", 'string' AS data_type, count(*) FILTER (WHERE title IS NULL) AS null_count FROM a
  UNION ALL SELECT 'company' AS "column", 'string' AS data_type, count(*) FILTER (WHERE company IS NULL) AS null_count FROM a
  UNION ALL SELECT 'location' AS "column", 'string' AS data_type, count(*) FILTER (WHERE location IS NULL) AS null_count FROM a
  UNION ALL SELECT 'sector' AS "column", 'string' AS data_type, count(*) FILTER (WHERE sector IS NULL) AS null_count FROM a
  UNION ALL SELECT 'fonction' AS "column", 'string' AS data_type, count(*) FILTER (WHERE fonction IS NULL) AS null_count FROM a
  UNION ALL SELECT 'experience' AS "column", 'string' AS data_type, count(*) FILTER (WHERE experience IS NULL) AS null_count FROM a
  UNION ALL SELECT 'education_level' AS "column", 'string' AS data_type, count(*) FILTER (WHERE education_level IS NULL) AS null_count FROM a
  UNION ALL SELECT 'contract_type' AS "column", 'string' AS data_type, count(*) FILTER (WHERE contract_type IS NULL) AS null_count FROM a
  UNION ALL SELECT 'salary' AS "column", 'string' AS data_type, count(*) FILTER (WHERE salary IS NULL) AS null_count FROM a
  UNION ALL SELECT 'salary_min' AS "column", 'bigint' AS data_type, count(*) FILTER (WHERE salary_min IS NULL) AS null_count FROM a
  UNION ALL SELECT 'salary_max' AS "column", 'bigint' AS data_type, count(*) FILTER (WHERE salary_max IS NULL) AS null_count FROM a
  UNION ALL SELECT 'description' AS "column", 'string' AS data_type, count(*) FILTER (WHERE description IS NULL) AS null_count FROM a
  UNION ALL SELECT 'requirements' AS "column", 'string' AS data_type, count(*) FILTER (WHERE requirements IS NULL) AS null_count FROM a
  UNION ALL SELECT 'url' AS "column", 'string' AS data_type, count(*) FILTER (WHERE url IS NULL) AS null_count FROM a
  UNION ALL SELECT 'date_posted' AS "column", 'date' AS data_type, count(*) FILTER (WHERE date_posted IS NULL) AS null_count FROM a
  UNION ALL SELECT 'date_scraped' AS "column", 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE date_scraped IS NULL) AS null_count FROM a
  UNION ALL SELECT 'is_active' AS "column", 'boolean' AS data_type, count(*) FILTER (WHERE is_active IS NULL) AS null_count FROM a
  UNION ALL SELECT 'view_count' AS "column", 'bigint' AS data_type, count(*) FILTER (WHERE view_count IS NULL) AS null_count FROM a
  UNION ALL SELECT 'likes' AS "column", 'bigint' AS data_type, count(*) FILTER (WHERE likes IS NULL) AS null_count FROM a
  UNION ALL SELECT 'created_at' AS "column", 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE created_at IS NULL) AS null_count FROM a
  UNION ALL SELECT 'updated_at' AS "column", 'timestamp_ntz' AS data_type, count(*) FILTER (WHERE updated_at IS NULL) AS null_count FROM a
)
SELECT "column", data_type, null_count, 100.0 * null_count / nullif(rows, 0) AS missing_pct,
  100.0 - 100.0 * null_count / nullif(rows, 0) AS complete_pct,
  CASE WHEN rows = 0 THEN NULL WHEN 100.0 - 100.0 * null_count / rows < 70 THEN 'red' WHEN 100.0 - 100.0 * null_count / rows < 90 THEN 'amber' ELSE 'green' END AS grade
FROM c, n
