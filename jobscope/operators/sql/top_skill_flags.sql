-- For every active posting and each of the twenty most frequent skills, whether it is mentioned.
WITH s AS (SELECT id, list_filter(['python', 'java', 'javascript', 'php', 'sql', 'mysql', 'postgresql', 'mongodb', 'redis', 'elasticsearch', 'docker', 'kubernetes', 'aws', 'azure', 'gcp', 'react', 'angular', 'vue', 'nodejs', 'spring', 'django', 'flask', 'laravel', 'symfony', 'tensorflow', 'pytorch', 'machine learning', 'deep learning', 'data science', 'analytics', 'tableau', 'power bi', 'excel', 'scrum', 'agile', 'git', 'github', 'jenkins', 'ci/cd', 'linux', 'windows', 'macos'], lambda k: contains(lower(coalesce(description, '')), k)) AS sk FROM jobs WHERE is_active),
c AS (SELECT skill, count(*) AS n FROM (SELECT unnest(sk) AS skill FROM s) GROUP BY skill),
top AS (SELECT skill, CAST(row_number() OVER (ORDER BY n DESC, skill) AS INTEGER) AS skill_rank FROM c QUALIFY row_number() OVER (ORDER BY n DESC, skill) <= 20)
SELECT s.id, top.skill, top.skill_rank, list_contains(s.sk, top.skill) AS has_skill FROM s CROSS JOIN top
