-- Distinct students handed over to sales per calendar day after midnight of 2016-09-01.
SELECT CAST(create_datetime AS DATE) AS create_date, count(DISTINCT student_id) AS students
FROM lead_log
WHERE log_kind = 'distribute' AND status = 2 AND create_datetime > TIMESTAMP '2016-09-01 00:00:00'
GROUP BY 1
