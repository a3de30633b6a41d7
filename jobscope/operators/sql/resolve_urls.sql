-- Whether each scraped record's url satisfies the collector's url rule.
SELECT run_id, position, url,
  coalesce(url <> '' AND regexp_full_match(url, '(?i)https?://(?:(?:[A-Z0-9](?:[A-Z0-9-]{0,61}[A-Z0-9])?\.)+[A-Z]{2,6}\.?|localhost|\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})(?::\d+)?(?:/?|[/?]\S+)'), false) AS url_valid
FROM scraped_records
