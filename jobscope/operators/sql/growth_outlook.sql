-- Three fastest-growing classified sectors and five most demanded taxonomy skills.
WITH c AS (SELECT *, CASE WHEN contains(txt, 'informatique') OR contains(txt, 'technology') OR contains(txt, 'software') OR contains(txt, 'développement') OR contains(txt, 'programmation') OR contains(txt, 'it') THEN 'IT & Technology' WHEN contains(txt, 'banque') OR contains(txt, 'finance') OR contains(txt, 'comptabilité') OR contains(txt, 'banking') OR contains(txt, 'financial') THEN 'Finance & Banking' WHEN contains(txt, 'santé') OR contains(txt, 'médical') OR contains(txt, 'health') OR contains(txt, 'healthcare') OR contains(txt, 'pharmaceutical') THEN 'Healthcare' WHEN contains(txt, 'éducation') OR contains(txt, 'enseignement') OR contains(txt, 'formation') OR contains(txt, 'education') OR contains(txt, 'teaching') THEN 'Education' WHEN contains(txt, 'industrie') OR contains(txt, 'manufacturing') OR contains(txt, 'production') OR contains(txt, 'usine') THEN 'Manufacturing' WHEN contains(txt, 'vente') OR contains(txt, 'marketing') OR contains(txt, 'commercial') OR contains(txt, 'sales') OR contains(txt, 'publicité') THEN 'Sales & Marketing' WHEN contains(txt, 'ingénierie') OR contains(txt, 'engineering') OR contains(txt, 'technique') OR contains(txt, 'technical') THEN 'Engineering' WHEN contains(txt, 'conseil') OR contains(txt, 'consulting') OR contains(txt, 'advisory') OR contains(txt, 'consultancy') THEN 'Consulting' ELSE coalesce(sector, 'Other') END AS sector_classified FROM (SELECT *, (trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(description, '')), '<[^>]+>', ' ', 'g'), '[^\pL\pN_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', ' ', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) || ' ' || trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(title, '')), '<[^>]+>', ' ', 'g'), '[^\pL\pN_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', ' ', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS txt FROM jobs WHERE is_active)),
m AS (SELECT sector_classified AS sector, CAST(date_trunc('month', date_scraped) AS DATE) AS month, count(*) AS n FROM c GROUP BY 1, 2),
g AS (SELECT sector, count(*) AS months, min(month) AS first_month, max(month) AS last_month,
        arg_min(n, month) AS first_n, arg_max(n, month) AS last_n FROM m GROUP BY sector),
p AS (SELECT *, 100.0 * (last_n - first_n) / first_n AS growth_pct FROM g WHERE months >= 2),
r AS (SELECT *, row_number() OVER (ORDER BY growth_pct DESC, sector) AS e, row_number() OVER (ORDER BY growth_pct, sector) AS d FROM p), t AS (SELECT id, unnest(list_filter([{'position': 1, 'skill': 'python', 'category': 'programming'}, {'position': 2, 'skill': 'java', 'category': 'programming'}, {'position': 3, 'skill': 'javascript', 'category': 'programming'}, {'position': 4, 'skill': 'php', 'category': 'programming'}, {'position': 5, 'skill': 'c++', 'category': 'programming'}, {'position': 6, 'skill': 'c#', 'category': 'programming'}, {'position': 7, 'skill': 'sql', 'category': 'programming'}, {'position': 8, 'skill': 'html', 'category': 'programming'}, {'position': 9, 'skill': 'css', 'category': 'programming'}, {'position': 10, 'skill': 'react', 'category': 'programming'}, {'position': 11, 'skill': 'angular', 'category': 'programming'}, {'position': 12, 'skill': 'vue', 'category': 'programming'}, {'position': 13, 'skill': 'machine learning', 'category': 'data_science'}, {'position': 14, 'skill': 'deep learning', 'category': 'data_science'}, {'position': 15, 'skill': 'ai', 'category': 'data_science'}, {'position': 16, 'skill': 'tensorflow', 'category': 'data_science'}, {'position': 17, 'skill': 'pytorch', 'category': 'data_science'}, {'position': 18, 'skill': 'pandas', 'category': 'data_science'}, {'position': 19, 'skill': 'numpy', 'category': 'data_science'}, {'position': 20, 'skill': 'scikit-learn', 'category': 'data_science'}, {'position': 21, 'skill': 'aws', 'category': 'cloud'}, {'position': 22, 'skill': 'azure', 'category': 'cloud'}, {'position': 23, 'skill': 'gcp', 'category': 'cloud'}, {'position': 24, 'skill': 'docker', 'category': 'cloud'}, {'position': 25, 'skill': 'kubernetes', 'category': 'cloud'}, {'position': 26, 'skill': 'cloud computing', 'category': 'cloud'}, {'position': 27, 'skill': 'mysql', 'category': 'databases'}, {'position': 28, 'skill': 'postgresql', 'category': 'databases'}, {'position': 29, 'skill': 'mongodb', 'category': 'databases'}, {'position': 30, 'skill': 'redis', 'category': 'databases'}, {'position': 31, 'skill': 'elasticsearch', 'category': 'databases'}, {'position': 32, 'skill': 'git', 'category': 'tools'}, {'position': 33, 'skill': 'jenkins', 'category': 'tools'}, {'position': 34, 'skill': 'jira', 'category': 'tools'}, {'position': 35, 'skill': 'confluence', 'category': 'tools'}, {'position': 36, 'skill': 'slack', 'category': 'tools'}], lambda e: contains(trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(description, '')), '<[^>]+>', ' ', 'g'), '[^\pL\pN_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', ' ', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), e.skill))) AS e FROM jobs WHERE is_active),
sk AS (SELECT e.skill AS skill, count(*) AS n FROM t GROUP BY 1)
SELECT 'sector' AS kind, CAST(e AS INTEGER) AS rank, sector AS name, growth_pct AS value FROM r WHERE e <= 3
UNION ALL SELECT 'skill', CAST(row_number() OVER (ORDER BY n DESC, skill) AS INTEGER), skill, CAST(n AS DOUBLE) FROM sk QUALIFY row_number() OVER (ORDER BY n DESC, skill) <= 5
