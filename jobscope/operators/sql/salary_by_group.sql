-- Count, mean and median salary per experience, sector and location value.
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
long AS (
  SELECT 'experience' AS field, experience AS value, salary_avg FROM salaried
  UNION ALL SELECT 'sector', sector, salary_avg FROM salaried
  UNION ALL SELECT 'location', location, salary_avg FROM salaried
)
SELECT field, value, count(*) AS n, avg(salary_avg) AS mean_salary, median(salary_avg) AS median_salary
FROM long WHERE value IS NOT NULL AND salary_avg IS NOT NULL GROUP BY field, value
