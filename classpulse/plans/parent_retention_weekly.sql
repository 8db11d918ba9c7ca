-- Share of each week's new parents who were active in every later week up to 2016-12-01.
WITH parents AS (
  SELECT id, CAST(date_trunc('week', min(min_login_day)) AS DATE) AS cohort_week
  FROM accounts WHERE dp = 'ACTIVE' AND user_type = 2 AND min_login_day <= DATE '2016-12-01'
  GROUP BY id
),
cohorts AS (SELECT cohort_week, count(*) AS parents FROM parents GROUP BY cohort_week),
grid AS (
  SELECT cohort_week, parents,
         unnest(range(0, CAST(date_diff('day', cohort_week, date_trunc('week', DATE '2016-12-01')) / 7 + 1 AS BIGINT))) AS week_no
  FROM cohorts
),
weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', dt) AS DATE) AS week FROM parent_activity
  WHERE is_active = 1 AND client_type IN ('wechat', 'app') AND dt <= DATE '2016-12-01'
),
active AS (
  SELECT p.cohort_week, date_diff('day', p.cohort_week, w.week) // 7 AS week_no, count(*) AS n
  FROM parents p JOIN weeks w ON w.user_id = p.id AND w.week >= p.cohort_week
  GROUP BY ALL
)
SELECT g.cohort_week, CAST(g.week_no AS INTEGER) AS week_no, g.parents, coalesce(a.n, 0) AS active,
       coalesce(a.n, 0) / g.parents AS retention
FROM grid g LEFT JOIN active a ON a.cohort_week = g.cohort_week AND a.week_no = g.week_no
