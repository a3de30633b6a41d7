-- Ten most demanded skills within each of the five largest sectors.
WITH a AS (SELECT * FROM jobs WHERE is_active),
top AS (SELECT sector FROM a WHERE sector IS NOT NULL GROUP BY sector ORDER BY count(*) DESC, sector LIMIT 5),
s AS (SELECT a.sector, unnest(list_filter(['python', 'java', 'javascript', 'php', 'sql', 'mysql', 'postgresql', 'mongodb', 'redis', 'elasticsearch', 'docker', 'kubernetes', 'aws', 'azure', 'gcp', 'react', 'angular', 'vue', 'nodejs', 'spring', 'django', 'flask', 'laravel', 'symfony', 'tensorflow', 'pytorch', 'machine learning', 'deep learning', 'data science', 'analytics', 'tableau', 'power bi', 'excel', 'scrum', 'agile', 'git', 'github', 'jenkins', 'ci/cd', 'linux', 'windows', 'macos'], lambda k: contains(lower(coalesce(description, '')), k))) AS skill FROM a JOIN top ON a.sector = top.sector),
c AS (SELECT sector, skill, count(*) AS postings FROM s GROUP BY sector, skill),
r AS (SELECT *, row_number() OVER (PARTITION BY sector ORDER BY postings DESC, skill) AS rank FROM c)
SELECT sector, CAST(rank AS INTEGER) AS rank, skill, postings FROM r WHERE rank <= 10
