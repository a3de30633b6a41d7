-- Mean of the last seven observed days against the first seven.
WITH d AS (SELECT date_posted AS date, count(*) AS n FROM jobs WHERE is_active AND date_posted IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY date) AS a, row_number() OVER (ORDER BY date DESC) AS b FROM d),
m AS (SELECT count(*) AS days, avg(n) FILTER (WHERE a <= 7) AS first_mean, avg(n) FILTER (WHERE b <= 7) AS last_mean FROM r)
SELECT first_mean, last_mean, CASE WHEN days > 7 AND last_mean > first_mean THEN 'increasing' ELSE 'decreasing' END AS direction FROM m
