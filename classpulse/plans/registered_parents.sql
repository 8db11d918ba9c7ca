-- Parents registered by 2016-12-01: current parent accounts whose first login is on or before that day.
SELECT DISTINCT id AS parent_id
FROM accounts
WHERE dp = 'ACTIVE' AND user_type = 2 AND min_login_day <= DATE '2016-12-01'
