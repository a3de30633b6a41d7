-- Active postings with NULL text, counters and other numbers filled.
WITH a AS (SELECT * FROM jobs WHERE is_active),
m AS (SELECT CAST(floor(median(id)) AS BIGINT) AS mid, CAST(floor(median(likes)) AS BIGINT) AS mlikes FROM a)
SELECT coalesce(id, m.mid, 0) AS id, coalesce(job_hash, 'Unknown') AS job_hash, coalesce(source, 'Not Specified') AS source,
  coalesce(title, 'Unknown') AS title, coalesce(company, 'Unknown') AS company, coalesce(location, 'Unknown') AS location,
  coalesce(sector, 'Unknown') AS sector, coalesce(fonction, 'Unknown') AS fonction, coalesce(experience, 'Unknown') AS experience,
  coalesce(education_level, 'Not Specified') AS education_level, coalesce(contract_type, 'Not Specified') AS contract_type,
  coalesce(salary, 'Unknown') AS salary, coalesce(salary_min, 0) AS salary_min, coalesce(salary_max, 0) AS salary_max,
  coalesce(description, 'Unknown') AS description, coalesce(requirements, 'Unknown') AS requirements, coalesce(url, 'Unknown') AS url,
  date_posted, date_scraped, is_active, coalesce(view_count, 0) AS view_count, coalesce(likes, m.mlikes, 0) AS likes, created_at, updated_at
FROM a, m
