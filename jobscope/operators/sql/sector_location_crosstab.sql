-- Zero-filled counts for the ten most common sectors by the eight most common locations.
WITH a AS (SELECT * FROM jobs WHERE is_active),
s AS (SELECT sector FROM a WHERE sector IS NOT NULL GROUP BY sector ORDER BY count(*) DESC, sector LIMIT 10),
l AS (SELECT location FROM a WHERE location IS NOT NULL GROUP BY location ORDER BY count(*) DESC, location LIMIT 8),
c AS (SELECT sector, location, count(*) AS n FROM a WHERE sector IS NOT NULL AND location IS NOT NULL GROUP BY sector, location)
SELECT s.sector, l.location, coalesce(c.n, 0) AS count FROM s CROSS JOIN l LEFT JOIN c ON c.sector = s.sector AND c.location = l.location
