-- Rows of each feed whose value in a column names nothing known.
SELECT 'oral_results' AS table_name, 'userid' AS column_name, count(*) AS total_rows, count(*) - count(userid) AS null_rows,
       count(*) FILTER (WHERE userid NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_rows,
       count(DISTINCT userid) FILTER (WHERE userid NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_values FROM oral_results
UNION ALL
SELECT 'oral_results' AS table_name, 'questiondocid' AS column_name, count(*) AS total_rows, count(*) - count(questiondocid) AS null_rows,
       count(*) FILTER (WHERE questiondocid NOT IN (SELECT doc_id FROM question_bank WHERE doc_id IS NOT NULL)) AS broken_rows,
       count(DISTINCT questiondocid) FILTER (WHERE questiondocid NOT IN (SELECT doc_id FROM question_bank WHERE doc_id IS NOT NULL)) AS broken_values FROM oral_results
UNION ALL
SELECT 'result_details' AS table_name, 'userid' AS column_name, count(*) AS total_rows, count(*) - count(userid) AS null_rows,
       count(*) FILTER (WHERE userid NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_rows,
       count(DISTINCT userid) FILTER (WHERE userid NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_values FROM result_details
UNION ALL
SELECT 'family_links' AS table_name, 'parent_id' AS column_name, count(*) AS total_rows, count(*) - count(parent_id) AS null_rows,
       count(*) FILTER (WHERE parent_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_rows,
       count(DISTINCT parent_id) FILTER (WHERE parent_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_values FROM family_links
UNION ALL
SELECT 'family_links' AS table_name, 'student_id' AS column_name, count(*) AS total_rows, count(*) - count(student_id) AS null_rows,
       count(*) FILTER (WHERE student_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_rows,
       count(DISTINCT student_id) FILTER (WHERE student_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_values FROM family_links
UNION ALL
SELECT 'payments' AS table_name, 'user_id' AS column_name, count(*) AS total_rows, count(*) - count(user_id) AS null_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_rows,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_values FROM payments
UNION ALL
SELECT 'parent_activity' AS table_name, 'user_id' AS column_name, count(*) AS total_rows, count(*) - count(user_id) AS null_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_rows,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_values FROM parent_activity
UNION ALL
SELECT 'app_log' AS table_name, 'userid' AS column_name, count(*) AS total_rows, count(*) - count(userid) AS null_rows,
       count(*) FILTER (WHERE userid NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_rows,
       count(DISTINCT userid) FILTER (WHERE userid NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_values FROM app_log
UNION ALL
SELECT 'parent_clicks' AS table_name, 'user_id' AS column_name, count(*) AS total_rows, count(*) - count(user_id) AS null_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_rows,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_values FROM parent_clicks
UNION ALL
SELECT 'homework' AS table_name, 'studentid' AS column_name, count(*) AS total_rows, count(*) - count(studentid) AS null_rows,
       count(*) FILTER (WHERE studentid NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_rows,
       count(DISTINCT studentid) FILTER (WHERE studentid NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_values FROM homework
UNION ALL
SELECT 'lead_log' AS table_name, 'student_id' AS column_name, count(*) AS total_rows, count(*) - count(student_id) AS null_rows,
       count(*) FILTER (WHERE student_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_rows,
       count(DISTINCT student_id) FILTER (WHERE student_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_values FROM lead_log
UNION ALL
SELECT 'parent_devices' AS table_name, 'user_id' AS column_name, count(*) AS total_rows, count(*) - count(user_id) AS null_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_rows,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_values FROM parent_devices
UNION ALL
SELECT 'parent_devices' AS table_name, 'model' AS column_name, count(*) AS total_rows, count(*) - count(model) AS null_rows,
       count(*) FILTER (WHERE model NOT IN (SELECT id FROM app_catalog WHERE kind = 'phone' AND id IS NOT NULL)) AS broken_rows,
       count(DISTINCT model) FILTER (WHERE model NOT IN (SELECT id FROM app_catalog WHERE kind = 'phone' AND id IS NOT NULL)) AS broken_values FROM parent_devices
UNION ALL
SELECT 'article_clicks' AS table_name, 'user_id' AS column_name, count(*) AS total_rows, count(*) - count(user_id) AS null_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_rows,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_values FROM article_clicks
UNION ALL
SELECT 'article_clicks' AS table_name, 'article_id' AS column_name, count(*) AS total_rows, count(*) - count(article_id) AS null_rows,
       count(*) FILTER (WHERE article_id NOT IN (SELECT id FROM app_catalog WHERE kind = 'article' AND id IS NOT NULL)) AS broken_rows,
       count(DISTINCT article_id) FILTER (WHERE article_id NOT IN (SELECT id FROM app_catalog WHERE kind = 'article' AND id IS NOT NULL)) AS broken_values FROM article_clicks
UNION ALL
SELECT 'student_feed' AS table_name, 'user_id' AS column_name, count(*) AS total_rows, count(*) - count(user_id) AS null_rows,
       count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_rows,
       count(DISTINCT user_id) FILTER (WHERE user_id NOT IN (SELECT id FROM accounts WHERE id IS NOT NULL)) AS broken_values FROM student_feed
