-- Classified postings with 'informatique' in the sector and 'casa' in the location, posted in 2026 H1.
SELECT * FROM jobs WHERE is_active AND source = 'classified' AND lower(sector) LIKE '%informatique%'
  AND lower(location) LIKE '%casa%' AND date_posted BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
