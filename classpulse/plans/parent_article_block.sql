-- Article reading of each parent from 2016-09-01 to 2016-12-01: articles, mean duration by topic, engagement.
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
