-- Sectors whose share of the last thirty days beats their overall share by more than 20%.
WITH a AS (SELECT * FROM jobs WHERE is_active AND sector IS NOT NULL),
mx AS (SELECT max(date_posted) AS latest FROM jobs WHERE is_active),
c AS (SELECT sector, count(*) AS overall, count(*) FILTER (WHERE date_posted >= (SELECT latest FROM mx) - INTERVAL 30 DAY) AS recent FROM a GROUP BY sector),
s AS (SELECT sector, recent * 1.0 / sum(recent) OVER () AS recent_share, overall * 1.0 / sum(overall) OVER () AS overall_share, recent FROM c)
SELECT sector, recent_share, overall_share, (recent_share - overall_share) / overall_share AS lift
FROM s WHERE recent > 0 AND (recent_share - overall_share) / overall_share > 0.2
