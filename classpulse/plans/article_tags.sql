-- Tags of current articles with the tags' current names.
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
