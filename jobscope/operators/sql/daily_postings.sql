-- Active postings per observed posting date.
SELECT date_posted AS date, count(*) AS count FROM jobs WHERE is_active AND date_posted IS NOT NULL GROUP BY date_posted
