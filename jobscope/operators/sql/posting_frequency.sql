-- Mean, deviation and range of daily counts with busiest and quietest dates.
WITH d AS (SELECT date_posted AS date, count(*) AS n FROM jobs WHERE is_active AND date_posted IS NOT NULL GROUP BY date_posted)
SELECT count(*) AS days, avg(n) AS mean_daily, stddev_samp(n) AS stddev_daily, min(n) AS min_daily, max(n) AS max_daily,
  arg_min(date, (-n, date)) AS busiest_date, arg_min(date, (n, date)) AS quietest_date FROM d
