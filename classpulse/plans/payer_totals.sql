-- Lifetime spend per user up to 2016-12-01 from orders above 0.50, each order once.
WITH orders AS (
  SELECT DISTINCT order_id, user_id, pay_amount FROM payments
  WHERE dt <= DATE '2016-12-01' AND pay_amount > 0.50 AND user_id IS NOT NULL
)
SELECT user_id, CAST(sum(pay_amount) AS DECIMAL(28, 2)) AS pay_amount
FROM orders GROUP BY user_id
