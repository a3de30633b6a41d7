-- Four-level tier of the stored minimum salary.
SELECT id, CASE WHEN salary_min IS NULL OR salary_min <= 0 THEN 'Not Specified' WHEN salary_min < 3000 THEN 'Low (< 3k)'
  WHEN salary_min < 6000 THEN 'Medium (3k-6k)' ELSE 'High (> 6k)' END AS salary_tier
FROM jobs WHERE is_active
