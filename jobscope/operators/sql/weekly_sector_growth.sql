-- Last seven days against the seven before, for the ten largest sectors with over ten rows.
WITH a AS (SELECT * FROM jobs WHERE is_active),
top AS (SELECT sector, count(*) AS n FROM a WHERE sector IS NOT NULL GROUP BY sector ORDER BY n DESC, sector LIMIT 10),
c AS (SELECT a.sector, count(*) FILTER (WHERE date_posted >= DATE '2026-05-26') AS recent,
        count(*) FILTER (WHERE date_posted >= DATE '2026-05-19' AND date_posted < DATE '2026-05-26') AS previous
      FROM a JOIN top ON a.sector = top.sector WHERE top.n > 10 GROUP BY a.sector)
SELECT sector, recent, previous, 100.0 * (recent - previous) / previous AS growth_pct FROM c WHERE previous > 0
