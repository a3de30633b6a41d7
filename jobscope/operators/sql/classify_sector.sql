-- Sector from the first keyword rule found in plain description + title, else the stored sector.
WITH c AS (SELECT *, CASE WHEN contains(txt, 'informatique') OR contains(txt, 'technology') OR contains(txt, 'software') OR contains(txt, 'développement') OR contains(txt, 'programmation') OR contains(txt, 'it') THEN 'IT & Technology' WHEN contains(txt, 'banque') OR contains(txt, 'finance') OR contains(txt, 'comptabilité') OR contains(txt, 'banking') OR contains(txt, 'financial') THEN 'Finance & Banking' WHEN contains(txt, 'santé') OR contains(txt, 'médical') OR contains(txt, 'health') OR contains(txt, 'healthcare') OR contains(txt, 'pharmaceutical') THEN 'Healthcare' WHEN contains(txt, 'éducation') OR contains(txt, 'enseignement') OR contains(txt, 'formation') OR contains(txt, 'education') OR contains(txt, 'teaching') THEN 'Education' WHEN contains(txt, 'industrie') OR contains(txt, 'manufacturing') OR contains(txt, 'production') OR contains(txt, 'usine') THEN 'Manufacturing' WHEN contains(txt, 'vente') OR contains(txt, 'marketing') OR contains(txt, 'commercial') OR contains(txt, 'sales') OR contains(txt, 'publicité') THEN 'Sales & Marketing' WHEN contains(txt, 'ingénierie') OR contains(txt, 'engineering') OR contains(txt, 'technique') OR contains(txt, 'technical') THEN 'Engineering' WHEN contains(txt, 'conseil') OR contains(txt, 'consulting') OR contains(txt, 'advisory') OR contains(txt, 'consultancy') THEN 'Consulting' ELSE coalesce(sector, 'Other') END AS sector_classified FROM (SELECT *, (trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(description, '')), '<[^>]+>', ' ', 'g'), '[^\pL\pN_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', ' ', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) || ' ' || trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(title, '')), '<[^>]+>', ' ', 'g'), '[^\pL\pN_\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', ' ', 'g'), '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS txt FROM jobs WHERE is_active))
SELECT id, sector_classified FROM c
