-- Household spend per parent at 2016-12-01: distinct (parent, child spend) pairs over current links plus the parent's own spend.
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
