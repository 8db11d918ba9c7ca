-- The channel-activity block for 2016-12-01 as it reads back from its TSV export.
SELECT user_id,
       CAST(sum(CASE WHEN client_type = 'wechat' THEN CASE WHEN is_active = 1 THEN 1 ELSE 0 END END) AS BIGINT) AS wechat_act,
       CAST(sum(CASE WHEN client_type = 'app' THEN CASE WHEN is_active = 1 THEN 1 ELSE 0 END END) AS BIGINT) AS app_act
FROM parent_activity
WHERE dt BETWEEN CAST(DATE '2016-12-01' - INTERVAL 180 DAY AS DATE) AND DATE '2016-12-01'
  AND client_type IN ('wechat', 'app')
GROUP BY user_id
