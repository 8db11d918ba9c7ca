-- Registered parents of 2016-11-30 with their channel activity of the 181 days ending that day.
WITH reg AS (
  SELECT DISTINCT id AS parent_id FROM accounts
  WHERE dp = 'ACTIVE' AND user_type = 2 AND min_login_day <= DATE '2016-11-30'
), act AS (
  SELECT user_id,
         CAST(sum(CASE WHEN client_type = 'wechat' THEN CASE WHEN is_active = 1 THEN 1 ELSE 0 END END) AS BIGINT) AS wechat_act,
         CAST(sum(CASE WHEN client_type = 'app' THEN CASE WHEN is_active = 1 THEN 1 ELSE 0 END END) AS BIGINT) AS app_act
  FROM parent_activity
  WHERE dt BETWEEN CAST(DATE '2016-11-30' - INTERVAL 180 DAY AS DATE) AND DATE '2016-11-30'
    AND client_type IN ('wechat', 'app')
  GROUP BY user_id
)
SELECT reg.parent_id AS other_parent_id, act.wechat_act AS wechat_act_day, act.app_act AS app_act_day
FROM reg LEFT JOIN act ON reg.parent_id = act.user_id
