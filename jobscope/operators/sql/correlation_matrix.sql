-- Pearson r for every ordered pair of posting measures on rows where both are present.
WITH a AS (SELECT *, length(description) AS description_length FROM jobs WHERE is_active),
cm AS (
  SELECT 'salary_min' AS x, 'salary_min' AS y, 0 AS xi, 0 AS yi, count(*) FILTER (WHERE salary_min IS NOT NULL AND salary_min IS NOT NULL) AS n, CASE WHEN covar_samp(CASE WHEN salary_min IS NOT NULL THEN CAST(salary_min AS DOUBLE) END, CASE WHEN salary_min IS NOT NULL THEN CAST(salary_min AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN salary_min IS NOT NULL THEN CAST(salary_min AS DOUBLE) END) * stddev_samp(CASE WHEN salary_min IS NOT NULL THEN CAST(salary_min AS DOUBLE) END), 0) IS NULL THEN NULL ELSE 1.0 END AS r FROM a
  UNION ALL SELECT 'salary_min' AS x, 'salary_max' AS y, 0 AS xi, 1 AS yi, count(*) FILTER (WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN salary_max IS NOT NULL THEN CAST(salary_min AS DOUBLE) END, CASE WHEN salary_min IS NOT NULL THEN CAST(salary_max AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN salary_max IS NOT NULL THEN CAST(salary_min AS DOUBLE) END) * stddev_samp(CASE WHEN salary_min IS NOT NULL THEN CAST(salary_max AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'salary_min' AS x, 'view_count' AS y, 0 AS xi, 2 AS yi, count(*) FILTER (WHERE salary_min IS NOT NULL AND view_count IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN view_count IS NOT NULL THEN CAST(salary_min AS DOUBLE) END, CASE WHEN salary_min IS NOT NULL THEN CAST(view_count AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN view_count IS NOT NULL THEN CAST(salary_min AS DOUBLE) END) * stddev_samp(CASE WHEN salary_min IS NOT NULL THEN CAST(view_count AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'salary_min' AS x, 'likes' AS y, 0 AS xi, 3 AS yi, count(*) FILTER (WHERE salary_min IS NOT NULL AND likes IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN likes IS NOT NULL THEN CAST(salary_min AS DOUBLE) END, CASE WHEN salary_min IS NOT NULL THEN CAST(likes AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN likes IS NOT NULL THEN CAST(salary_min AS DOUBLE) END) * stddev_samp(CASE WHEN salary_min IS NOT NULL THEN CAST(likes AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'salary_min' AS x, 'description_length' AS y, 0 AS xi, 4 AS yi, count(*) FILTER (WHERE salary_min IS NOT NULL AND description_length IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN description_length IS NOT NULL THEN CAST(salary_min AS DOUBLE) END, CASE WHEN salary_min IS NOT NULL THEN CAST(description_length AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN description_length IS NOT NULL THEN CAST(salary_min AS DOUBLE) END) * stddev_samp(CASE WHEN salary_min IS NOT NULL THEN CAST(description_length AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'salary_max' AS x, 'salary_min' AS y, 1 AS xi, 0 AS yi, count(*) FILTER (WHERE salary_max IS NOT NULL AND salary_min IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN salary_min IS NOT NULL THEN CAST(salary_max AS DOUBLE) END, CASE WHEN salary_max IS NOT NULL THEN CAST(salary_min AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN salary_min IS NOT NULL THEN CAST(salary_max AS DOUBLE) END) * stddev_samp(CASE WHEN salary_max IS NOT NULL THEN CAST(salary_min AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'salary_max' AS x, 'salary_max' AS y, 1 AS xi, 1 AS yi, count(*) FILTER (WHERE salary_max IS NOT NULL AND salary_max IS NOT NULL) AS n, CASE WHEN covar_samp(CASE WHEN salary_max IS NOT NULL THEN CAST(salary_max AS DOUBLE) END, CASE WHEN salary_max IS NOT NULL THEN CAST(salary_max AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN salary_max IS NOT NULL THEN CAST(salary_max AS DOUBLE) END) * stddev_samp(CASE WHEN salary_max IS NOT NULL THEN CAST(salary_max AS DOUBLE) END), 0) IS NULL THEN NULL ELSE 1.0 END AS r FROM a
  UNION ALL SELECT 'salary_max' AS x, 'view_count' AS y, 1 AS xi, 2 AS yi, count(*) FILTER (WHERE salary_max IS NOT NULL AND view_count IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN view_count IS NOT NULL THEN CAST(salary_max AS DOUBLE) END, CASE WHEN salary_max IS NOT NULL THEN CAST(view_count AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN view_count IS NOT NULL THEN CAST(salary_max AS DOUBLE) END) * stddev_samp(CASE WHEN salary_max IS NOT NULL THEN CAST(view_count AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'salary_max' AS x, 'likes' AS y, 1 AS xi, 3 AS yi, count(*) FILTER (WHERE salary_max IS NOT NULL AND likes IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN likes IS NOT NULL THEN CAST(salary_max AS DOUBLE) END, CASE WHEN salary_max IS NOT NULL THEN CAST(likes AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN likes IS NOT NULL THEN CAST(salary_max AS DOUBLE) END) * stddev_samp(CASE WHEN salary_max IS NOT NULL THEN CAST(likes AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'salary_max' AS x, 'description_length' AS y, 1 AS xi, 4 AS yi, count(*) FILTER (WHERE salary_max IS NOT NULL AND description_length IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN description_length IS NOT NULL THEN CAST(salary_max AS DOUBLE) END, CASE WHEN salary_max IS NOT NULL THEN CAST(description_length AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN description_length IS NOT NULL THEN CAST(salary_max AS DOUBLE) END) * stddev_samp(CASE WHEN salary_max IS NOT NULL THEN CAST(description_length AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'view_count' AS x, 'salary_min' AS y, 2 AS xi, 0 AS yi, count(*) FILTER (WHERE view_count IS NOT NULL AND salary_min IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN salary_min IS NOT NULL THEN CAST(view_count AS DOUBLE) END, CASE WHEN view_count IS NOT NULL THEN CAST(salary_min AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN salary_min IS NOT NULL THEN CAST(view_count AS DOUBLE) END) * stddev_samp(CASE WHEN view_count IS NOT NULL THEN CAST(salary_min AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'view_count' AS x, 'salary_max' AS y, 2 AS xi, 1 AS yi, count(*) FILTER (WHERE view_count IS NOT NULL AND salary_max IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN salary_max IS NOT NULL THEN CAST(view_count AS DOUBLE) END, CASE WHEN view_count IS NOT NULL THEN CAST(salary_max AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN salary_max IS NOT NULL THEN CAST(view_count AS DOUBLE) END) * stddev_samp(CASE WHEN view_count IS NOT NULL THEN CAST(salary_max AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'view_count' AS x, 'view_count' AS y, 2 AS xi, 2 AS yi, count(*) FILTER (WHERE view_count IS NOT NULL AND view_count IS NOT NULL) AS n, CASE WHEN covar_samp(CASE WHEN view_count IS NOT NULL THEN CAST(view_count AS DOUBLE) END, CASE WHEN view_count IS NOT NULL THEN CAST(view_count AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN view_count IS NOT NULL THEN CAST(view_count AS DOUBLE) END) * stddev_samp(CASE WHEN view_count IS NOT NULL THEN CAST(view_count AS DOUBLE) END), 0) IS NULL THEN NULL ELSE 1.0 END AS r FROM a
  UNION ALL SELECT 'view_count' AS x, 'likes' AS y, 2 AS xi, 3 AS yi, count(*) FILTER (WHERE view_count IS NOT NULL AND likes IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN likes IS NOT NULL THEN CAST(view_count AS DOUBLE) END, CASE WHEN view_count IS NOT NULL THEN CAST(likes AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN likes IS NOT NULL THEN CAST(view_count AS DOUBLE) END) * stddev_samp(CASE WHEN view_count IS NOT NULL THEN CAST(likes AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'view_count' AS x, 'description_length' AS y, 2 AS xi, 4 AS yi, count(*) FILTER (WHERE view_count IS NOT NULL AND description_length IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN description_length IS NOT NULL THEN CAST(view_count AS DOUBLE) END, CASE WHEN view_count IS NOT NULL THEN CAST(description_length AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN description_length IS NOT NULL THEN CAST(view_count AS DOUBLE) END) * stddev_samp(CASE WHEN view_count IS NOT NULL THEN CAST(description_length AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'likes' AS x, 'salary_min' AS y, 3 AS xi, 0 AS yi, count(*) FILTER (WHERE likes IS NOT NULL AND salary_min IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN salary_min IS NOT NULL THEN CAST(likes AS DOUBLE) END, CASE WHEN likes IS NOT NULL THEN CAST(salary_min AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN salary_min IS NOT NULL THEN CAST(likes AS DOUBLE) END) * stddev_samp(CASE WHEN likes IS NOT NULL THEN CAST(salary_min AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'likes' AS x, 'salary_max' AS y, 3 AS xi, 1 AS yi, count(*) FILTER (WHERE likes IS NOT NULL AND salary_max IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN salary_max IS NOT NULL THEN CAST(likes AS DOUBLE) END, CASE WHEN likes IS NOT NULL THEN CAST(salary_max AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN salary_max IS NOT NULL THEN CAST(likes AS DOUBLE) END) * stddev_samp(CASE WHEN likes IS NOT NULL THEN CAST(salary_max AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'likes' AS x, 'view_count' AS y, 3 AS xi, 2 AS yi, count(*) FILTER (WHERE likes IS NOT NULL AND view_count IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN view_count IS NOT NULL THEN CAST(likes AS DOUBLE) END, CASE WHEN likes IS NOT NULL THEN CAST(view_count AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN view_count IS NOT NULL THEN CAST(likes AS DOUBLE) END) * stddev_samp(CASE WHEN likes IS NOT NULL THEN CAST(view_count AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'likes' AS x, 'likes' AS y, 3 AS xi, 3 AS yi, count(*) FILTER (WHERE likes IS NOT NULL AND likes IS NOT NULL) AS n, CASE WHEN covar_samp(CASE WHEN likes IS NOT NULL THEN CAST(likes AS DOUBLE) END, CASE WHEN likes IS NOT NULL THEN CAST(likes AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN likes IS NOT NULL THEN CAST(likes AS DOUBLE) END) * stddev_samp(CASE WHEN likes IS NOT NULL THEN CAST(likes AS DOUBLE) END), 0) IS NULL THEN NULL ELSE 1.0 END AS r FROM a
  UNION ALL SELECT 'likes' AS x, 'description_length' AS y, 3 AS xi, 4 AS yi, count(*) FILTER (WHERE likes IS NOT NULL AND description_length IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN description_length IS NOT NULL THEN CAST(likes AS DOUBLE) END, CASE WHEN likes IS NOT NULL THEN CAST(description_length AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN description_length IS NOT NULL THEN CAST(likes AS DOUBLE) END) * stddev_samp(CASE WHEN likes IS NOT NULL THEN CAST(description_length AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'description_length' AS x, 'salary_min' AS y, 4 AS xi, 0 AS yi, count(*) FILTER (WHERE description_length IS NOT NULL AND salary_min IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN salary_min IS NOT NULL THEN CAST(description_length AS DOUBLE) END, CASE WHEN description_length IS NOT NULL THEN CAST(salary_min AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN salary_min IS NOT NULL THEN CAST(description_length AS DOUBLE) END) * stddev_samp(CASE WHEN description_length IS NOT NULL THEN CAST(salary_min AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'description_length' AS x, 'salary_max' AS y, 4 AS xi, 1 AS yi, count(*) FILTER (WHERE description_length IS NOT NULL AND salary_max IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN salary_max IS NOT NULL THEN CAST(description_length AS DOUBLE) END, CASE WHEN description_length IS NOT NULL THEN CAST(salary_max AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN salary_max IS NOT NULL THEN CAST(description_length AS DOUBLE) END) * stddev_samp(CASE WHEN description_length IS NOT NULL THEN CAST(salary_max AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'description_length' AS x, 'view_count' AS y, 4 AS xi, 2 AS yi, count(*) FILTER (WHERE description_length IS NOT NULL AND view_count IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN view_count IS NOT NULL THEN CAST(description_length AS DOUBLE) END, CASE WHEN description_length IS NOT NULL THEN CAST(view_count AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN view_count IS NOT NULL THEN CAST(description_length AS DOUBLE) END) * stddev_samp(CASE WHEN description_length IS NOT NULL THEN CAST(view_count AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'description_length' AS x, 'likes' AS y, 4 AS xi, 3 AS yi, count(*) FILTER (WHERE description_length IS NOT NULL AND likes IS NOT NULL) AS n, greatest(least(covar_samp(CASE WHEN likes IS NOT NULL THEN CAST(description_length AS DOUBLE) END, CASE WHEN description_length IS NOT NULL THEN CAST(likes AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN likes IS NOT NULL THEN CAST(description_length AS DOUBLE) END) * stddev_samp(CASE WHEN description_length IS NOT NULL THEN CAST(likes AS DOUBLE) END), 0), 1.0), -1.0) AS r FROM a
  UNION ALL SELECT 'description_length' AS x, 'description_length' AS y, 4 AS xi, 4 AS yi, count(*) FILTER (WHERE description_length IS NOT NULL AND description_length IS NOT NULL) AS n, CASE WHEN covar_samp(CASE WHEN description_length IS NOT NULL THEN CAST(description_length AS DOUBLE) END, CASE WHEN description_length IS NOT NULL THEN CAST(description_length AS DOUBLE) END) / nullif(stddev_samp(CASE WHEN description_length IS NOT NULL THEN CAST(description_length AS DOUBLE) END) * stddev_samp(CASE WHEN description_length IS NOT NULL THEN CAST(description_length AS DOUBLE) END), 0) IS NULL THEN NULL ELSE 1.0 END AS r FROM a
)
SELECT x, y, n, r FROM cm
