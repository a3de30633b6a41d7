-- First and second digit runs of the raw salary text, and the first alone.
WITH r AS (SELECT run_id, position, regexp_extract_all(coalesce(salary, ''), '[0-9]+') AS runs FROM scraped_records)
SELECT run_id, position, TRY_CAST(runs[1] AS BIGINT) AS low, TRY_CAST(coalesce(runs[2], runs[1]) AS BIGINT) AS high,
  TRY_CAST(runs[1] AS BIGINT) AS first_number FROM r
