-- Lifetime spend per household at 2016-12-01, each member's spend counted once.
WITH RECURSIVE edges AS (
  SELECT parent_id AS src, student_id AS dst FROM family_links WHERE dp = 'ACTIVE'
  UNION
  SELECT student_id AS src, parent_id AS dst FROM family_links WHERE dp = 'ACTIVE'
), reach(node, other) AS (
  SELECT src, src FROM edges
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other
), comp AS (
  SELECT node, min(other) AS household_id FROM reach GROUP BY node
), orders AS (
  SELECT DISTINCT order_id, user_id, pay_amount FROM payments
  WHERE dt <= DATE '2016-12-01' AND pay_amount > 0.50 AND user_id IS NOT NULL
), spend AS (
  SELECT user_id, sum(pay_amount) AS pay_amount FROM orders GROUP BY user_id
)
SELECT c.household_id, CAST(count(*) AS BIGINT) AS members,
       CAST(coalesce(sum(s.pay_amount), 0) AS DECIMAL(28, 2)) AS pay_amount
FROM comp c LEFT JOIN spend s ON s.user_id = c.node
GROUP BY c.household_id
