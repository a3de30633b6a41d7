-- Character and word counts of title and description, and three city flags.
SELECT id, CAST(length(title) AS INTEGER) AS title_length,
  CAST(len(regexp_extract_all(title, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS INTEGER) AS title_word_count,
  CAST(length(description) AS INTEGER) AS description_length,
  CAST(len(regexp_extract_all(description, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS INTEGER) AS description_word_count,
  coalesce(contains(lower(location), 'casablanca'), false) AS is_casablanca,
  coalesce(contains(lower(location), 'rabat'), false) AS is_rabat,
  coalesce(contains(lower(location), 'marrakech'), false) AS is_marrakech
FROM jobs WHERE is_active
