-- Bag union of the legacy board and classified tables by column name, tagged with the site.
SELECT post_id, title, url, likes, company_desc, mission_desc, pub_start, pub_end, posts_proposed, sector, fonction, experience,
  study_level, contract_type, telework, NULL::VARCHAR AS ad_id, NULL::VARCHAR AS company, NULL::VARCHAR AS location,
  NULL::VARCHAR AS date_posted, NULL::VARCHAR AS time_posted, NULL::VARCHAR AS company_type, NULL::VARCHAR AS salary,
  NULL::VARCHAR AS education_level, NULL::VARCHAR AS advertiser, NULL::VARCHAR AS view_count, NULL::VARCHAR AS description, 'board' AS source
FROM board_archive
UNION ALL
SELECT NULL, title, url, NULL, NULL, NULL, NULL, NULL, NULL, sector, fonction, NULL, NULL, contract_type, NULL,
  ad_id, company, location, date_posted, time_posted, company_type, salary, education_level, advertiser, view_count, description, 'classified'
FROM classified_archive
