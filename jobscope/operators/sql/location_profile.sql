-- Per location: postings, mean stated minimum salary and modal sector (smallest on ties).
WITH a AS (SELECT * FROM jobs WHERE is_active AND location IS NOT NULL),
sc AS (SELECT location, sector, count(*) AS n FROM a WHERE sector IS NOT NULL GROUP BY location, sector),
top AS (SELECT location, sector FROM (SELECT *, row_number() OVER (PARTITION BY location ORDER BY n DESC, sector) AS r FROM sc) WHERE r = 1)
SELECT a.location, count(*) AS postings, avg(salary_min) AS mean_salary_min, any_value(top.sector) AS top_sector
FROM a LEFT JOIN top USING (location) GROUP BY a.location
