-- Quartiles, 1.5 IQR whiskers and outliers of salary per sector and overall.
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
s AS (SELECT sector, salary_avg FROM salaried WHERE salary_avg IS NOT NULL),
tagged AS (SELECT sector, false AS overall, salary_avg FROM s WHERE sector IS NOT NULL
           UNION ALL SELECT NULL, true, salary_avg FROM s),
q AS (SELECT sector, overall, count(*) AS n, quantile_cont(salary_avg, 0.25) AS q1,
             quantile_cont(salary_avg, 0.5) AS median, quantile_cont(salary_avg, 0.75) AS q3
      FROM tagged GROUP BY sector, overall)
SELECT q.sector, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
  min(t.salary_avg) FILTER (WHERE t.salary_avg >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(t.salary_avg) FILTER (WHERE t.salary_avg <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  count(*) FILTER (WHERE t.salary_avg < q.q1 - 1.5 * (q.q3 - q.q1) OR t.salary_avg > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM tagged t JOIN q ON t.overall = q.overall AND t.sector IS NOT DISTINCT FROM q.sector
GROUP BY q.sector, q.overall, q.n, q.q1, q.median, q.q3
