-- Summary statistics of salary average, view count, likes and skill count.
WITH sal AS (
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
x AS (SELECT salary_avg, view_count, likes, len(list_filter(['python', 'java', 'javascript', 'php', 'sql', 'mysql', 'postgresql', 'mongodb', 'redis', 'elasticsearch', 'docker', 'kubernetes', 'aws', 'azure', 'gcp', 'react', 'angular', 'vue', 'nodejs', 'spring', 'django', 'flask', 'laravel', 'symfony', 'tensorflow', 'pytorch', 'machine learning', 'deep learning', 'data science', 'analytics', 'tableau', 'power bi', 'excel', 'scrum', 'agile', 'git', 'github', 'jenkins', 'ci/cd', 'linux', 'windows', 'macos'], lambda k: contains(lower(coalesce(description, '')), k))) AS skills_count FROM salaried),
long AS (SELECT 'salary_avg' AS field, CAST(salary_avg AS DOUBLE) AS v FROM x UNION ALL SELECT 'view_count', view_count FROM x
         UNION ALL SELECT 'likes', likes FROM x UNION ALL SELECT 'skills_count', skills_count FROM x),
s AS (SELECT field, count(v) AS n, avg(v) AS mean FROM long WHERE v IS NOT NULL GROUP BY field),
mo AS (SELECT l.field, avg(power(v - mean, 2)) AS m2, avg(power(v - mean, 3)) AS m3, avg(power(v - mean, 4)) AS m4
       FROM long l JOIN s USING (field) WHERE v IS NOT NULL GROUP BY l.field),
q AS (SELECT field, median(v) AS median, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max,
        quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.95) AS p95
      FROM long WHERE v IS NOT NULL GROUP BY field)
SELECT s.field, n, mean, median, stddev, min, max,
  CASE WHEN stddev > 0 THEN m3 / power(m2, 1.5) END AS skewness, CASE WHEN stddev > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis,
  p25, p75, p90, p95 FROM s JOIN mo USING (field) JOIN q USING (field)
