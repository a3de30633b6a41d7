-- Sector and function diversity per row and mean skills per posting, graded.
WITH a AS (SELECT *, len(list_filter(['python', 'java', 'javascript', 'php', 'sql', 'mysql', 'postgresql', 'mongodb', 'redis', 'elasticsearch', 'docker', 'kubernetes', 'aws', 'azure', 'gcp', 'react', 'angular', 'vue', 'nodejs', 'spring', 'django', 'flask', 'laravel', 'symfony', 'tensorflow', 'pytorch', 'machine learning', 'deep learning', 'data science', 'analytics', 'tableau', 'power bi', 'excel', 'scrum', 'agile', 'git', 'github', 'jenkins', 'ci/cd', 'linux', 'windows', 'macos'], lambda k: contains(lower(coalesce(description, '')), k))) AS n FROM jobs WHERE is_active),
m AS (SELECT count(DISTINCT sector) * 1.0 / nullif(count(*), 0) AS sector_diversity,
        count(DISTINCT fonction) * 1.0 / nullif(count(*), 0) AS function_diversity, avg(n) AS average_skills_per_job FROM a)
SELECT *, CASE WHEN average_skills_per_job > 5 THEN 'high' WHEN average_skills_per_job > 3 THEN 'medium' ELSE 'low' END AS skill_complexity FROM m
