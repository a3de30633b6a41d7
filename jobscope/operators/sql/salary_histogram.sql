-- Twenty equal-width salary bins from minimum to maximum, empty bins included.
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
s AS (SELECT salary_avg AS v FROM salaried WHERE salary_avg IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS n FROM s),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 1 ELSE least(CAST(floor((s.v - r.lo) / ((r.hi - r.lo) / 20)) AS INTEGER) + 1, 20) END AS bin
      FROM s, r),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin),
g AS (SELECT CAST(i AS INTEGER) AS bin, r.lo, r.hi FROM r, range(1, 21) t(i) WHERE r.n > 0 AND (r.hi > r.lo OR i = 1))
SELECT g.bin,
  CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin - 1) * (g.hi - g.lo) / 20 END AS lower,
  CASE WHEN g.hi = g.lo THEN g.hi WHEN g.bin = 20 THEN g.hi ELSE g.lo + g.bin * (g.hi - g.lo) / 20 END AS upper,
  coalesce(c.cnt, 0) AS count
FROM g LEFT JOIN c USING (bin)
