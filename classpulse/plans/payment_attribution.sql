-- Monthly revenue, split equally over the channel days of the payer and linked parents in the 30 days before.
WITH orders AS (
  SELECT DISTINCT order_id, user_id, pay_amount, dt FROM payments WHERE pay_amount > 0.50 AND user_id IS NOT NULL
),
people AS (
  SELECT order_id, user_id AS person FROM orders
  UNION
  SELECT o.order_id, l.parent_id FROM orders o JOIN family_links l ON l.student_id = o.user_id AND l.dp = 'ACTIVE'
),
used AS (
  SELECT user_id, client_type AS channel, dt FROM parent_activity WHERE is_active = 1 AND client_type IN ('wechat', 'app')
  UNION
  SELECT user_id, 'article', dt FROM article_clicks
),
touches AS (
  SELECT DISTINCT o.order_id, u.channel, u.dt FROM orders o
  JOIN people p ON p.order_id = o.order_id
  JOIN used u ON u.user_id = p.person AND u.dt BETWEEN o.dt - 30 AND o.dt - 1
),
shares AS (
  SELECT order_id, channel, count(*) / sum(count(*)) OVER (PARTITION BY order_id) AS share FROM touches GROUP BY order_id, channel
)
SELECT CAST(date_trunc('month', o.dt) AS DATE) AS month, coalesce(s.channel, 'none') AS channel, count(*) AS orders,
       sum(CAST(o.pay_amount AS DOUBLE) * coalesce(s.share, 1)) AS amount
FROM orders o LEFT JOIN shares s ON s.order_id = o.order_id
GROUP BY ALL
