-- Ten unread articles per parent on 2016-12-01, by the similarity of articles that share readers.
WITH reads AS (
  SELECT DISTINCT user_id, article_id FROM article_clicks
  WHERE dt BETWEEN CAST(DATE '2016-12-01' - INTERVAL 180 DAY AS DATE) AND DATE '2016-12-01'
    AND article_id IN (SELECT id FROM app_catalog WHERE kind = 'article' AND dp = 'ACTIVE')
),
readers AS (SELECT article_id, count(*) AS n FROM reads GROUP BY article_id),
shared AS (
  SELECT x.article_id, y.article_id AS other, count(*) AS n
  FROM reads x JOIN reads y ON x.user_id = y.user_id AND x.article_id <> y.article_id
  GROUP BY x.article_id, y.article_id HAVING count(*) >= 2
),
scored AS (
  SELECT s.article_id, s.other, s.n / (a.n + b.n - s.n) AS similarity
  FROM shared s JOIN readers a ON a.article_id = s.article_id JOIN readers b ON b.article_id = s.other
),
neighbours AS (
  SELECT * FROM scored
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY similarity DESC, other) <= 20
),
found AS (
  SELECT r.user_id, n.other AS article_id, max(n.similarity) AS score
  FROM reads r JOIN neighbours n ON n.article_id = r.article_id
  WHERE (r.user_id, n.other) NOT IN (SELECT (user_id, article_id) FROM reads)
  GROUP BY r.user_id, n.other
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, article_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, article_id) AS rank FROM found
) WHERE rank <= 10
