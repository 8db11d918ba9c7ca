-- Rows per load day and lateness (load day minus event day) for the client log and the sales-lead log.
SELECT 'app_log' AS feed, dt, CAST(datediff('day', CAST(event_time AS DATE), dt) AS INTEGER) AS lateness_days, count(*) AS rows
FROM app_log WHERE event_time IS NOT NULL AND dt IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'lead_log' AS feed, dt, CAST(datediff('day', CAST(create_datetime AS DATE), dt) AS INTEGER) AS lateness_days, count(*) AS rows
FROM lead_log WHERE create_datetime IS NOT NULL AND dt IS NOT NULL GROUP BY 2, 3
