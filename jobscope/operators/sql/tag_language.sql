-- French and English marker counts in the lower-cased description and the resulting tag.
WITH c AS (SELECT id,
  CAST(len(list_filter(['le', 'la', 'les', 'de', 'du', 'des', 'et', 'ou', 'pour', 'avec', 'dans'], lambda k: contains(lower(coalesce(description, '')), k))) AS INTEGER) AS french_count,
  CAST(len(list_filter(['the', 'and', 'or', 'for', 'with', 'in', 'of', 'to', 'a', 'an'], lambda k: contains(lower(coalesce(description, '')), k))) AS INTEGER) AS english_count
  FROM jobs WHERE is_active)
SELECT id, french_count, english_count, CASE WHEN french_count > english_count THEN 'french' WHEN english_count > french_count THEN 'english' ELSE 'unknown' END AS language FROM c
