-- Distinct skills, distinct skills per mention and mean skills per posting.
WITH s AS (SELECT list_filter(['python', 'java', 'javascript', 'php', 'sql', 'mysql', 'postgresql', 'mongodb', 'redis', 'elasticsearch', 'docker', 'kubernetes', 'aws', 'azure', 'gcp', 'react', 'angular', 'vue', 'nodejs', 'spring', 'django', 'flask', 'laravel', 'symfony', 'tensorflow', 'pytorch', 'machine learning', 'deep learning', 'data science', 'analytics', 'tableau', 'power bi', 'excel', 'scrum', 'agile', 'git', 'github', 'jenkins', 'ci/cd', 'linux', 'windows', 'macos'], lambda k: contains(lower(coalesce(description, '')), k)) AS sk FROM jobs WHERE is_active),
m AS (SELECT count(*) AS rows, coalesce(sum(len(sk)), 0) AS mentions FROM s),
d AS (SELECT count(DISTINCT x) AS distinct_skills FROM (SELECT unnest(sk) AS x FROM s))
SELECT distinct_skills, mentions, distinct_skills * 1.0 / nullif(mentions, 0) AS diversity_ratio, mentions * 1.0 / nullif(rows, 0) AS mean_skills_per_posting FROM d, m
