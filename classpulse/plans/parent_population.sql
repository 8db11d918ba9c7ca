-- Monthly-active parents: every wechat row, plus app rows after 2016-12-01 minus 180 days; one row per source row.
SELECT user_id AS u_parent_id
FROM parent_activity
WHERE client_type = 'wechat'
   OR (client_type = 'app' AND dt > CAST(DATE '2016-12-01' - INTERVAL 180 DAY AS DATE))
