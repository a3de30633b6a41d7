-- Salary bounds from the raw salary text: first a-b pair, else the first number.
WITH k AS (SELECT run_id, position, regexp_replace(coalesce(salary, ''), '[^0-9\-\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS kept FROM scraped_records),
p AS (SELECT *, regexp_matches(kept, '([0-9]+)[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*-[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+)') AS has_pair FROM k)
SELECT run_id, position,
  TRY_CAST(CASE WHEN has_pair THEN regexp_extract(kept, '([0-9]+)[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*-[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+)', 1) ELSE regexp_extract(kept, '([0-9]+)', 1) END AS BIGINT) AS salary_min,
  TRY_CAST(CASE WHEN has_pair THEN regexp_extract(kept, '([0-9]+)[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*-[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*([0-9]+)', 2) ELSE regexp_extract(kept, '([0-9]+)', 1) END AS BIGINT) AS salary_max
FROM p
