-- Rows kept after deleting inactive postings last updated before 2026-03-04 00:00.
SELECT * FROM jobs WHERE NOT coalesce(NOT is_active AND updated_at < TIMESTAMP '2026-03-04 00:00:00', false)
