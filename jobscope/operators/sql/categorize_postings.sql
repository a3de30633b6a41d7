-- Experience, education, contract and company-size categories by first matching keyword rule.
WITH r AS (SELECT run_id, position, lower(experience) AS e, lower(education_level) AS d, lower(contract_type) AS c, lower(company_type) AS t FROM scraped_records)
SELECT run_id, position,
  CASE WHEN e IS NULL OR e = '' THEN 'Unknown'
    WHEN contains(e, 'junior') OR contains(e, 'débutant') OR contains(e, 'entry') OR contains(e, '0-2') THEN 'Junior'
    WHEN contains(e, 'senior') OR contains(e, 'expérimenté') OR contains(e, '5+') OR contains(e, '7+') THEN 'Senior'
    WHEN contains(e, 'lead') OR contains(e, 'manager') OR contains(e, 'chef') OR contains(e, 'director') THEN 'Leadership'
    WHEN contains(e, 'mid') OR contains(e, 'moyen') OR contains(e, '2-5') OR contains(e, '3-5') THEN 'Mid-level' ELSE 'Unknown' END AS experience_category,
  CASE WHEN d IS NULL OR d = '' THEN 'Unknown'
    WHEN contains(d, 'doctorat') OR contains(d, 'phd') OR contains(d, 'doctorate') THEN 'Doctorate'
    WHEN contains(d, 'master') OR contains(d, 'mastère') OR contains(d, 'ingénieur') THEN 'Master'
    WHEN contains(d, 'licence') OR contains(d, 'bachelor') OR contains(d, 'bac+3') THEN 'Bachelor'
    WHEN contains(d, 'bac+2') OR contains(d, 'dut') OR contains(d, 'bts') THEN 'Associate'
    WHEN contains(d, 'bac') OR contains(d, 'secondaire') THEN 'High School' ELSE 'Other' END AS education_category,
  CASE WHEN c IS NULL OR c = '' THEN 'Unknown'
    WHEN contains(c, 'cdi') OR contains(c, 'permanent') OR contains(c, 'indefinite') THEN 'Permanent'
    WHEN contains(c, 'cdd') OR contains(c, 'temporary') OR contains(c, 'fixed') THEN 'Temporary'
    WHEN contains(c, 'stage') OR contains(c, 'internship') THEN 'Internship'
    WHEN contains(c, 'freelance') OR contains(c, 'consultant') OR contains(c, 'independent') THEN 'Freelance'
    WHEN contains(c, 'part-time') OR contains(c, 'temps partiel') THEN 'Part-time' ELSE 'Other' END AS contract_category,
  CASE WHEN t IS NULL OR t = '' THEN 'Unknown'
    WHEN contains(t, 'startup') OR contains(t, 'start-up') THEN 'Startup'
    WHEN contains(t, 'multinational') OR contains(t, 'international') OR contains(t, 'global') THEN 'Large Enterprise'
    WHEN contains(t, 'pme') OR contains(t, 'sme') OR contains(t, 'medium') THEN 'Medium Enterprise'
    WHEN contains(t, 'small') OR contains(t, 'petite') THEN 'Small Enterprise' ELSE 'Unknown' END AS company_size_category
FROM r
