-- Twenty skills mentioned by the most active postings.
WITH s AS (SELECT unnest(list_filter(['python', 'java', 'javascript', 'php', 'sql', 'mysql', 'postgresql', 'mongodb', 'redis', 'elasticsearch', 'docker', 'kubernetes', 'aws', 'azure', 'gcp', 'react', 'angular', 'vue', 'nodejs', 'spring', 'django', 'flask', 'laravel', 'symfony', 'tensorflow', 'pytorch', 'machine learning', 'deep learning', 'data science', 'analytics', 'tableau', 'power bi', 'excel', 'scrum', 'agile', 'git', 'github', 'jenkins', 'ci/cd', 'linux', 'windows', 'macos'], lambda k: contains(lower(coalesce(description, '')), k))) AS skill FROM jobs WHERE is_active),
c AS (SELECT skill, count(*) AS postings FROM s GROUP BY skill)
SELECT CAST(row_number() OVER (ORDER BY postings DESC, skill) AS INTEGER) AS rank, skill, postings FROM c ORDER BY postings DESC, skill LIMIT 20
