-- Scraped records repeating an earlier record in every column.
WITH d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM scraped_records)), t AS (SELECT count(*) AS rows FROM scraped_records)
SELECT rows, rows - n AS duplicate_rows, 100.0 * (rows - n) / nullif(rows, 0) AS duplicate_pct FROM t, d
