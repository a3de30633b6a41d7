-- Exact lookups of lower-cased experience and location; unmatched values kept.
SELECT id,
  CASE lower(experience) WHEN 'débutant' THEN 'Entry Level' WHEN 'junior' THEN 'Entry Level' WHEN 'confirmé' THEN 'Mid Level'
    WHEN 'sénior' THEN 'Senior Level' WHEN 'expert' THEN 'Expert Level' WHEN 'manager' THEN 'Management'
    WHEN 'directeur' THEN 'Executive' ELSE experience END AS experience_standardized,
  CASE lower(location) WHEN 'casa' THEN 'Casablanca' WHEN 'casablanca' THEN 'Casablanca' WHEN 'rabat' THEN 'Rabat'
    WHEN 'fès' THEN 'Fès' WHEN 'fez' THEN 'Fès' WHEN 'marrakech' THEN 'Marrakech' WHEN 'marrakesh' THEN 'Marrakech'
    WHEN 'agadir' THEN 'Agadir' WHEN 'tanger' THEN 'Tanger' WHEN 'tangier' THEN 'Tanger' ELSE location END AS location_standardized
FROM jobs WHERE is_active
