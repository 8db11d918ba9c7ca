-- Per first-registration day: students registered, and those handed over at or after their first registration.
WITH r AS (
  SELECT student_id, min(create_datetime) AS first_reg FROM lead_log
  WHERE log_kind = 'status' AND status = 1 AND create_datetime > TIMESTAMP '2016-09-01 00:00:00'
  GROUP BY student_id
), d AS (
  SELECT student_id, max(create_datetime) AS last_dist FROM lead_log
  WHERE log_kind = 'distribute' AND status = 2 AND create_datetime > TIMESTAMP '2016-09-01 00:00:00'
  GROUP BY student_id
)
SELECT CAST(r.first_reg AS DATE) AS create_date, count(*) AS registered,
       count(*) FILTER (WHERE d.last_dist >= r.first_reg) AS converted
FROM r LEFT JOIN d USING (student_id)
GROUP BY 1
