-- Usage sessions of the client log, parted by more than 30 minutes without an event.
WITH events AS (
  SELECT DISTINCT userid, appkey, op, event_time FROM app_log WHERE userid IS NOT NULL AND event_time IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN event_time > lag(event_time) OVER (PARTITION BY userid ORDER BY event_time) + INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS new
  FROM events
),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY userid ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT userid, min(event_time) AS session_start, max(event_time) AS session_end,
       epoch_us(max(event_time) - min(event_time)) / 1e6 AS seconds,
       count(*) AS events, count(DISTINCT appkey) AS apps
FROM numbered
GROUP BY userid, session
