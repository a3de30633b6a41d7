-- Twenty equal-width bins of text length per field, with whole-number comparisons at the bounds.
WITH lengths AS (
  SELECT 'description' AS field, length(description) AS n FROM jobs WHERE is_active AND description IS NOT NULL
  UNION ALL SELECT 'requirements', length(requirements) FROM jobs WHERE is_active AND requirements IS NOT NULL
), ranges AS (SELECT field, min(n) AS low, max(n) - min(n) AS span FROM lengths GROUP BY field),
bins AS (SELECT *, unnest(CASE WHEN span = 0 THEN [1] ELSE range(1, 21) END) AS bin FROM ranges)
SELECT b.field, CAST(b.bin AS INTEGER) AS bin, b.low + (b.bin - 1) * b.span / 20.0 AS lower,
  b.low + b.bin * b.span / 20.0 AS upper, count(l.n) AS count
FROM bins b LEFT JOIN lengths l ON l.field = b.field AND (b.span = 0 OR (
  (l.n - b.low) * 20 >= (b.bin - 1) * b.span AND ((l.n - b.low) * 20 < b.bin * b.span OR b.bin = 20)))
GROUP BY b.field, b.bin, b.low, b.span
