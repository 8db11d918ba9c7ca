-- The wide parent table of 2016-12-01: population rows left-joined to the click, log, activity, pay and article blocks.
WITH pop AS (
SELECT user_id AS u_parent_id
FROM parent_activity
WHERE client_type = 'wechat'
   OR (client_type = 'app' AND dt > CAST(DATE '2016-12-01' - INTERVAL 180 DAY AS DATE))
), clicks AS (
SELECT user_id AS click_parent_id,
       CAST(sum(coalesce(mess_tab_click, 0)) AS BIGINT) AS mess_tab_sum,
       CAST(sum(coalesce(grow_tab_click, 0)) AS BIGINT) AS grow_tab_sum,
       CAST(sum(coalesce(study_tab_click, 0)) AS BIGINT) AS study_tab_sum,
       CAST(sum(coalesce(edu_tab_click, 0)) AS BIGINT) AS edu_tab_sum,
       CAST(sum(coalesce(chat_click, 0)) AS BIGINT) AS chat_sum,
       CAST(sum(coalesce(edu_artical_click, 0)) AS BIGINT) AS edu_article_sum,
       CAST(sum(coalesce(select_artical_click, 0)) AS BIGINT) AS select_article_sum,
       CAST(sum(coalesce(sys_mess_click, 0)) AS BIGINT) AS sys_mess_sum,
       CAST(sum(coalesce(growth_task_click, 0)) AS BIGINT) AS growth_task_sum,
       CAST(sum(coalesce(develop_click, 0)) AS BIGINT) AS develop_sum
FROM parent_clicks
WHERE dt BETWEEN CAST(DATE '2016-12-01' - INTERVAL 180 DAY AS DATE) AND DATE '2016-12-01'
GROUP BY user_id
), logs AS (
SELECT userid AS log_parent_id,
       count(*) FILTER (WHERE op IN ('math_done_flower', 'en_done_flower', 'class_chat_new_flower_click')) AS flower,
       count(*) FILTER (WHERE op IN ('o_3S1az3Yx', 'o_cMuQDIW0')) AS artical,
       count(*) FILTER (WHERE op IN ('o_7Rt7UDIv', 'o_f5o8EwRV', 'o_p3bJAcfv', 'o_XQMBZ7v0', 'o_2rLJ1sSA', 'o_g8tKpVab', 'o_9xSoF4fp', 'o_8Buic6BH', 'o_0nZdJeML', 'o_jyVQtQfi', 'o_evLqCAFq')) AS walkman
FROM app_log
WHERE dt BETWEEN CAST(DATE '2016-12-01' - INTERVAL 180 DAY AS DATE) AND DATE '2016-12-01'
  AND appkey IN ('parent_android', 'parent_ios')
GROUP BY userid
), act AS (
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
), pay AS (
WITH orders AS (
  SELECT DISTINCT order_id, user_id, pay_amount FROM payments
  WHERE dt <= DATE '2016-12-01' AND pay_amount > 0.50 AND user_id IS NOT NULL
), spend AS (
  SELECT user_id, sum(pay_amount) AS pay_amount FROM orders GROUP BY user_id
), links AS (
  SELECT DISTINCT parent_id, student_id FROM family_links WHERE dp = 'ACTIVE'
), children AS (
  SELECT DISTINCT l.parent_id, s.pay_amount FROM links l JOIN spend s ON s.user_id = l.student_id
), own AS (
  SELECT DISTINCT s.user_id AS parent_id, s.pay_amount FROM spend s
  WHERE s.user_id IN (SELECT id FROM accounts WHERE dp = 'ACTIVE' AND user_type = 2)
)
SELECT parent_id AS pay_parent_id, CAST(sum(pay_amount) AS DECIMAL(28, 2)) AS pay_amount
FROM (SELECT * FROM children UNION ALL SELECT * FROM own)
GROUP BY parent_id
), article AS (
WITH tagged AS (
WITH news AS (
  SELECT DISTINCT id, name AS title, unnest(CAST(json_extract(CASE WHEN json_valid(taglist) THEN taglist END, '$[*]') AS JSON[])) AS raw
  FROM app_catalog WHERE kind = 'article' AND dp = 'ACTIVE'
), ids AS (
  SELECT DISTINCT id, title,
         coalesce(TRY_CAST(json_extract_string(raw, '$."$numberLong"') AS BIGINT), TRY_CAST(raw ->> '$' AS BIGINT)) AS tag_id
  FROM news
), names AS (
  SELECT DISTINCT TRY_CAST(id AS BIGINT) AS tag_id, name AS tag_name FROM app_catalog WHERE kind = 'tag' AND dp = 'ACTIVE'
)
SELECT ids.id, ids.title, ids.tag_id, names.tag_name FROM ids LEFT JOIN names ON ids.tag_id = names.tag_id
), clicks AS (
  SELECT a.*, t.tag_name FROM article_clicks a LEFT JOIN tagged t ON a.article_id = t.id
  WHERE a.dt BETWEEN DATE '2016-09-01' AND DATE '2016-12-01'
)
SELECT user_id AS article_parent_id,
       count(DISTINCT article_id) AS article_sum,
       count(DISTINCT article_id) FILTER (WHERE tag_name = '数学') AS math_article_sum,
       count(DISTINCT article_id) FILTER (WHERE tag_name = '语文') AS che_article_sum,
       count(DISTINCT article_id) FILTER (WHERE tag_name = '英语') AS eng_article_sum,
       count(DISTINCT article_id) FILTER (WHERE tag_name = '亲子沟通') AS family_article_sum,
       count(DISTINCT article_id) FILTER (WHERE tag_name = '教育话题') AS educ_article_sum,
       count(DISTINCT article_id) FILTER (WHERE tag_name = '升学考试') AS exam_article_sum,
       count(DISTINCT article_id) FILTER (WHERE tag_name = '兴趣培养') AS intrest_article_sum,
       avg(duration) FILTER (WHERE tag_name = '数学') AS math_avg_duration,
       avg(duration) FILTER (WHERE tag_name = '语文') AS che_avg_duration,
       avg(duration) FILTER (WHERE tag_name = '英语') AS eng_avg_duration,
       avg(duration) FILTER (WHERE tag_name = '亲子沟通') AS family_avg_duration,
       avg(duration) FILTER (WHERE tag_name = '教育话题') AS educ_avg_duration,
       avg(duration) FILTER (WHERE tag_name = '升学考试') AS exam_avg_duration,
       avg(duration) FILTER (WHERE tag_name = '兴趣培养') AS intrest_avg_duration,
       CAST(sum(coalesce(help_num, 0)) AS BIGINT) AS help_sum,
       CAST(sum(coalesce(no_help_num, 0)) AS BIGINT) AS no_help_sum,
       CAST(sum(coalesce(share, 0) + coalesce(transmit_num, 0)) AS BIGINT) AS share_sum,
       CAST(sum(coalesce(comment_num, 0)) AS BIGINT) AS comment_sum,
       CAST(sum(coalesce(more_click, 0)) AS BIGINT) AS more_click_sum,
       CAST(sum(coalesce(unfold_click, 0)) AS BIGINT) AS unfold_click_sum,
       CAST(sum(coalesce(praise_num, 0)) AS BIGINT) AS praise_sum
FROM clicks
GROUP BY user_id
)
SELECT pop.u_parent_id,
       clicks.mess_tab_sum, clicks.grow_tab_sum, clicks.study_tab_sum, clicks.edu_tab_sum, clicks.chat_sum,
       clicks.edu_article_sum, clicks.select_article_sum, clicks.sys_mess_sum, clicks.growth_task_sum, clicks.develop_sum,
       logs.flower, logs.artical, logs.walkman,
       act.wechat_act_day, act.app_act_day,
       pay.pay_amount,
       article.* EXCLUDE (article_parent_id),
       DATE '2016-12-01' AS dt
FROM pop
LEFT JOIN clicks ON pop.u_parent_id = clicks.click_parent_id
LEFT JOIN logs ON pop.u_parent_id = logs.log_parent_id
LEFT JOIN act ON pop.u_parent_id = act.other_parent_id
LEFT JOIN pay ON pop.u_parent_id = pay.pay_parent_id
LEFT JOIN article ON pop.u_parent_id = article.article_parent_id
