-- Length and word statistics of descriptions and requirements.
WITH a AS (SELECT * FROM jobs WHERE is_active),
long AS (SELECT 'description' AS field, description AS t FROM a UNION ALL SELECT 'requirements', requirements FROM a),
m AS (SELECT field, length(t) AS len, len(regexp_extract_all(t, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS words FROM long WHERE t IS NOT NULL)
SELECT field, count(*) AS non_null, avg(len) AS mean_length, min(len) AS min_length, max(len) AS max_length,
  sum(words) AS total_words, avg(words) AS mean_words, count(*) FILTER (WHERE len = 0) AS empty FROM m GROUP BY field
