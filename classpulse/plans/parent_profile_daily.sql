-- Parents registered by 2016-12-01 with their channel activity of the 181 days ending that day and phone brand.
WITH reg AS (
  SELECT DISTINCT id AS parent_id FROM accounts
  WHERE dp = 'ACTIVE' AND user_type = 2 AND min_login_day <= DATE '2016-12-01'
), act AS (
  SELECT user_id,
         CAST(sum(CASE WHEN client_type = 'wechat' THEN CASE WHEN is_active = 1 THEN 1 ELSE 0 END END) AS BIGINT) AS wechat_act,
         CAST(sum(CASE WHEN client_type = 'app' THEN CASE WHEN is_active = 1 THEN 1 ELSE 0 END END) AS BIGINT) AS app_act
  FROM parent_activity
  WHERE dt BETWEEN CAST(DATE '2016-12-01' - INTERVAL 180 DAY AS DATE) AND DATE '2016-12-01'
    AND client_type IN ('wechat', 'app')
  GROUP BY user_id
), phone AS (
SELECT DISTINCT d.user_id, b.brand
FROM parent_devices d
LEFT JOIN (SELECT id AS model, name AS brand FROM app_catalog WHERE kind = 'phone') b ON d.model = b.model
WHERE d.dt = DATE '2016-12-01'
)
SELECT DISTINCT reg.parent_id, act.wechat_act, act.app_act, phone.brand, DATE '2016-12-01' AS dt
FROM reg LEFT JOIN act ON reg.parent_id = act.user_id LEFT JOIN phone ON reg.parent_id = phone.user_id
