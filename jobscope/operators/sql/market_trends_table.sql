-- Count, mean salary and growth per posting date, sector and location.
WITH g AS (SELECT date_posted AS date, sector, location, count(*) AS job_count,
             avg((salary_min + salary_max) / 2.0) FILTER (WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL) AS avg_salary
           FROM jobs WHERE is_active AND date_posted IS NOT NULL AND sector IS NOT NULL AND location IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, 100.0 * (job_count - lag(job_count) OVER w) / lag(job_count) OVER w AS growth_rate
FROM g WINDOW w AS (PARTITION BY sector, location ORDER BY date)
