-- Students handed over to sales (0 when nobody registered) and students at both stages, after midnight of 2016-09-01.
WITH r AS (
  SELECT DISTINCT student_id FROM lead_log
  WHERE log_kind = 'status' AND status = 1 AND create_datetime > TIMESTAMP '2016-09-01 00:00:00'
), d AS (
  SELECT DISTINCT student_id FROM lead_log
  WHERE log_kind = 'distribute' AND status = 2 AND create_datetime > TIMESTAMP '2016-09-01 00:00:00'
)
SELECT CAST(CASE WHEN (SELECT count(*) FROM r) > 0 THEN (SELECT count(*) FROM d) ELSE 0 END AS BIGINT) AS distributed,
       CAST((SELECT count(*) FROM d WHERE student_id IN (SELECT student_id FROM r)) AS BIGINT) AS registered_and_distributed
