-- Four data-collection checks with value, threshold and whether each fires.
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
), sal AS (
  SELECT *, regexp_replace(coalesce(salary, ''), '[^0-9\-\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS kept FROM jobs WHERE is_active
), sal2 AS (
  SELECT *, regexp_matches(kept, '([0-9]+)[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*-[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+)') AS has_pair FROM sal
), sal3 AS (
  SELECT *,
    TRY_CAST(CASE WHEN has_pair THEN regexp_extract(kept, '([0-9]+)[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*-[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+)', 1) ELSE regexp_extract(kept, '([0-9]+)', 1) END AS BIGINT) AS lo,
    TRY_CAST(CASE WHEN has_pair THEN regexp_extract(kept, '([0-9]+)[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*-[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+)', 2) ELSE regexp_extract(kept, '([0-9]+)', 1) END AS BIGINT) AS hi
  FROM sal2
), salaried AS (
  SELECT *, CASE WHEN lo IS NULL THEN CAST(hi AS DOUBLE) WHEN hi IS NULL THEN CAST(lo AS DOUBLE) ELSE (lo + hi) / 2.0 END AS salary_avg FROM sal3
),
mv AS (SELECT max(100.0 * null_count / nullif(rows, 0)) AS v FROM c, n),
cov AS (SELECT 100.0 * count(salary_avg) / nullif(count(*), 0) AS sal, 100.0 * count(*) FILTER (WHERE len(list_filter(['python', 'java', 'javascript', 'php', 'sql', 'mysql', 'postgresql', 'mongodb', 'redis', 'elasticsearch', 'docker', 'kubernetes', 'aws', 'azure', 'gcp', 'react', 'angular', 'vue', 'nodejs', 'spring', 'django', 'flask', 'laravel', 'symfony', 'tensorflow', 'pytorch', 'machine learning', 'deep learning', 'data science', 'analytics', 'tableau', 'power bi', 'excel', 'scrum', 'agile', 'git', 'github', 'jenkins', 'ci/cd', 'linux', 'windows', 'macos'], lambda k: contains(lower(coalesce(description, '')), k))) > 0) / nullif(count(*), 0) AS sk FROM salaried),
loc AS (SELECT 100.0 * coalesce(sum(k), 0) / (SELECT rows FROM n) AS v FROM (SELECT count(*) AS k FROM a WHERE location IS NOT NULL GROUP BY location ORDER BY k DESC LIMIT 3))
SELECT 'missing_values' AS "check", mv.v AS value, 30.0 AS threshold, coalesce(mv.v > 30, false) AS fired FROM mv
UNION ALL SELECT 'salary_coverage', cov.sal, 30.0, coalesce(cov.sal < 30, false) FROM cov
UNION ALL SELECT 'skill_coverage', cov.sk, 50.0, coalesce(cov.sk < 50, false) FROM cov
UNION ALL SELECT 'location_concentration', loc.v, 80.0, coalesce(loc.v > 80, false) FROM loc
