-- Raw posting-date text parsed with the ordered day-first and English-month formats, then ISO.
WITH r AS (SELECT run_id, position, regexp_replace(date_posted, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t FROM scraped_records)
SELECT run_id, position,
  CASE WHEN t IS NULL OR lower(t) IN ('', 'nan', 'none', 'null') THEN NULL ELSE coalesce(
    CASE WHEN year(try_strptime(t, '%Y-%m-%d')) >= 1000 THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END,
    CASE WHEN year(try_strptime(t, '%d/%m/%Y')) >= 1000 THEN CAST(try_strptime(t, '%d/%m/%Y') AS DATE) END,
    CASE WHEN year(try_strptime(t, '%d-%m-%Y')) >= 1000 THEN CAST(try_strptime(t, '%d-%m-%Y') AS DATE) END,
    CASE WHEN year(try_strptime(t, '%d %m %Y')) >= 1000 THEN CAST(try_strptime(t, '%d %m %Y') AS DATE) END,
    CASE WHEN year(try_strptime(t, '%d.%m.%Y')) >= 1000 THEN CAST(try_strptime(t, '%d.%m.%Y') AS DATE) END,
    CASE WHEN year(try_strptime(t, '%Y/%m/%d')) >= 1000 THEN CAST(try_strptime(t, '%Y/%m/%d') AS DATE) END,
    CASE WHEN year(try_strptime(t, '%d-%b-%Y')) >= 1000 THEN CAST(try_strptime(t, '%d-%b-%Y') AS DATE) END,
    CASE WHEN year(try_strptime(t, '%d %b %Y')) >= 1000 THEN CAST(try_strptime(t, '%d %b %Y') AS DATE) END,
    CASE WHEN year(try_strptime(t, '%d/%b/%Y')) >= 1000 THEN CAST(try_strptime(t, '%d/%b/%Y') AS DATE) END,
    CASE WHEN year(try_strptime(t, '%B %d, %Y')) >= 1000 THEN CAST(try_strptime(t, '%B %d, %Y') AS DATE) END,
    CASE WHEN year(try_strptime(t, '%d %B %Y')) >= 1000 THEN CAST(try_strptime(t, '%d %B %Y') AS DATE) END,
    CASE WHEN year(try_strptime(t, '%Y-%m-%d %H:%M:%S')) >= 1000 THEN CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS DATE) END,
    CASE WHEN year(try_strptime(t, '%d/%m/%Y %H:%M')) >= 1000 THEN CAST(try_strptime(t, '%d/%m/%Y %H:%M') AS DATE) END,
    CASE WHEN year(try_strptime(t, '%d-%m-%Y %H:%M:%S')) >= 1000 THEN CAST(try_strptime(t, '%d-%m-%Y %H:%M:%S') AS DATE) END,
    TRY_CAST(nullif(regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?)?$', 1), '') AS DATE)) END AS date_posted
FROM r
