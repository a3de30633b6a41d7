-- Mean weekend-day total against mean weekday total.
SELECT count(*) FILTER (WHERE isodow(date_posted) >= 6) / 2.0 AS weekend_avg,
       count(*) FILTER (WHERE isodow(date_posted) <= 5) / 5.0 AS weekday_avg
FROM jobs WHERE is_active AND date_posted IS NOT NULL
