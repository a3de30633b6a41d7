-- One row per active posting and taxonomy skill found in its plain-cleaned description.
WITH t AS (SELECT id, unnest(list_filter([{'position': 1, 'skill': 'python', 'category': 'programming'}, {'position': 2, 'skill': 'java', 'category': 'programming'}, {'position': 3, 'skill': 'javascript', 'category': 'programming'}, {'position': 4, 'skill': 'php', 'category': 'programming'}, {'position': 5, 'skill': 'c++', 'category': 'programming'}, {'position': 6, 'skill': 'c#', 'category': 'programming'}, {'position': 7, 'skill': 'sql', 'category': 'programming'}, {'position': 8, 'skill': 'html', 'category': 'programming'}, {'position': 9, 'skill': 'css', 'category': 'programming'}, {'position': 10, 'skill': 'react', 'category': 'programming'}, {'position': 11, 'skill': 'angular', 'category': 'programming'}, {'position': 12, 'skill': 'vue', 'category': 'programming'}, {'position': 13, 'skill': 'machine learning', 'category': 'data_science'}, {'position': 14, 'skill': 'deep learning', 'category': 'data_science'}, {'position': 15, 'skill': 'ai', 'category': 'data_science'}, {'position': 16, 'skill': 'tensorflow', 'category': 'data_science'}, {'position': 17, 'skill': 'pytorch', 'category': 'data_science'}, {'position': 18, 'skill': 'pandas', 'category': 'data_science'}, {'position': 19, 'skill': 'numpy', 'category': 'data_science'}, {'position': 20, 'skill': 'scikit-learn', 'category': 'data_science'}, {'position': 21, 'skill': 'aws', 'category': 'cloud'}, {'position': 22, 'skill': 'azure', 'category': 'cloud'}, {'position': 23, 'skill': 'gcp', 'category': 'cloud'}, {'position': 24, 'skill': 'docker', 'category': 'cloud'}, {'position': 25, 'skill': 'kubernetes', 'category': 'cloud'}, {'position': 26, 'skill': 'cloud computing', 'category': 'cloud'}, {'position': 27, 'skill': 'mysql', 'category': 'databases'}, {'position': 28, 'skill': 'postgresql', 'category': 'databases'}, {'position': 29, 'skill': 'mongodb', 'category': 'databases'}, {'position': 30, 'skill': 'redis', 'category': 'databases'}, {'position': 31, 'skill': 'elasticsearch', 'category': 'databases'}, {'position': 32, 'skill': 'git', 'category': 'tools'}, {'position': 33, 'skill': 'jenkins', 'category': 'tools'}, {'position': 34, 'skill': 'jira', 'category': 'tools'}, {'position': 35, 'skill': 'confluence', 'category': 'tools'}, {'position': 36, 'skill': 'slack', 'category': 'tools'}], lambda e: contains(trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(description, '')), '<[^>]+>', ' ', 'g'), '[^\pL\pN_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', ' ', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')), e.skill))) AS e FROM jobs WHERE is_active)
SELECT id, e.skill AS skill, e.category AS category, CAST(e.position AS INTEGER) AS position FROM t
