-- Per calendar day after midnight of 2016-09-01: registered and handed-over students, 0 where a stage is absent.
WITH r AS (
  SELECT CAST(create_datetime AS DATE) AS create_date, count(DISTINCT student_id) AS n FROM lead_log
  WHERE log_kind = 'status' AND status = 1 AND create_datetime > TIMESTAMP '2016-09-01 00:00:00' GROUP BY 1
), d AS (
  SELECT CAST(create_datetime AS DATE) AS create_date, count(DISTINCT student_id) AS n FROM lead_log
  WHERE log_kind = 'distribute' AND status = 2 AND create_datetime > TIMESTAMP '2016-09-01 00:00:00' GROUP BY 1
)
SELECT coalesce(r.create_date, d.create_date) AS create_date,
       coalesce(r.n, 0) AS registered, coalesce(d.n, 0) AS distributed
FROM r FULL OUTER JOIN d ON r.create_date = d.create_date
