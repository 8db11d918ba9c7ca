-- Rows of every feed that name a person whose account is deleted, with no current version.
WITH erased AS (
  SELECT id FROM accounts WHERE id IS NOT NULL GROUP BY id
  HAVING bool_or(dp = 'DELETED') AND NOT coalesce(bool_or(dp = 'ACTIVE'), false)
),
named AS (
  SELECT id AS person_id, 'accounts' AS table_name FROM accounts
  UNION ALL
  SELECT userid AS person_id, 'oral_results' AS table_name FROM oral_results
  UNION ALL
  SELECT userid AS person_id, 'result_details' AS table_name FROM result_details
  UNION ALL
  SELECT user_id AS person_id, 'payments' AS table_name FROM payments
  UNION ALL
  SELECT user_id AS person_id, 'parent_activity' AS table_name FROM parent_activity
  UNION ALL
  SELECT userid AS person_id, 'app_log' AS table_name FROM app_log
  UNION ALL
  SELECT user_id AS person_id, 'parent_clicks' AS table_name FROM parent_clicks
  UNION ALL
  SELECT studentid AS person_id, 'homework' AS table_name FROM homework
  UNION ALL
  SELECT student_id AS person_id, 'lead_log' AS table_name FROM lead_log
  UNION ALL
  SELECT user_id AS person_id, 'parent_devices' AS table_name FROM parent_devices
  UNION ALL
  SELECT user_id AS person_id, 'article_clicks' AS table_name FROM article_clicks
  UNION ALL
  SELECT user_id AS person_id, 'student_feed' AS table_name FROM student_feed
  UNION ALL
  SELECT parent_id, 'family_links' FROM family_links
  UNION ALL
  SELECT student_id, 'family_links' FROM family_links WHERE student_id IS DISTINCT FROM parent_id
)
SELECT person_id, table_name, count(*) AS removed_rows
FROM named WHERE person_id IN (SELECT id FROM erased)
GROUP BY person_id, table_name
