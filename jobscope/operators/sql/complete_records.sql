-- Active rows with no NULL in any of the 24 columns.
WITH a AS (SELECT * FROM jobs WHERE is_active)
SELECT count(*) AS rows,
  count(*) FILTER (WHERE id IS NOT NULL AND job_hash IS NOT NULL AND source IS NOT NULL AND title IS NOT NULL AND company IS NOT NULL
    AND location IS NOT NULL AND sector IS NOT NULL AND fonction IS NOT NULL AND experience IS NOT NULL AND education_level IS NOT NULL
    AND contract_type IS NOT NULL AND salary IS NOT NULL AND salary_min IS NOT NULL AND salary_max IS NOT NULL AND description IS NOT NULL
    AND requirements IS NOT NULL AND url IS NOT NULL AND date_posted IS NOT NULL AND date_scraped IS NOT NULL AND is_active IS NOT NULL
    AND view_count IS NOT NULL AND likes IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL) AS complete_rows,
  100.0 * complete_rows / nullif(count(*), 0) AS complete_pct
FROM a
