-- Daily distinct registered students over the whole lead log, as the stream leaves them.
SELECT CAST(create_datetime AS DATE) AS create_date, count(DISTINCT student_id) AS students
FROM lead_log
WHERE log_kind = 'status' AND status = 1 AND create_datetime > TIMESTAMP '2016-09-01 00:00:00'
GROUP BY 1
