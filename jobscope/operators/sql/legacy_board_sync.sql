-- Scraped board records whose listing id is not yet in the legacy board table, in its all-text layout.
SELECT post_id, title, url, CAST(likes AS VARCHAR) AS likes, company AS company_desc, description AS mission_desc,
  date_posted AS pub_start, pub_end, NULL::VARCHAR AS posts_proposed, sector, fonction, experience,
  education_level AS study_level, contract_type, telework
FROM scraped_records r WHERE post_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM board_archive b WHERE b.post_id = r.post_id)
