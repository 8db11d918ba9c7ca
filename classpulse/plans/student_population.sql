-- Current students whose first homework happened before 2016-12-01 began.
SELECT DISTINCT id AS student_id FROM accounts
WHERE dp = 'ACTIVE' AND user_type = 1 AND first_hw_time <= TIMESTAMP '2016-12-01 00:00:00'
