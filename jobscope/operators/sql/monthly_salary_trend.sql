-- Mean stated minimum salary per scrape month.
SELECT CAST(date_trunc('month', date_scraped) AS DATE) AS month, count(salary_min) AS n, avg(salary_min) AS mean_salary_min
FROM jobs WHERE is_active GROUP BY 1
