-- Each student's current and longest run of practice days up to 2016-12-01.
WITH days AS (
  SELECT DISTINCT student_id, day FROM (
    SELECT userid AS student_id, dt AS day FROM oral_results
    UNION ALL SELECT userid, dt FROM result_details
    UNION ALL SELECT studentid, CAST(finished_at AS DATE) FROM homework
    UNION ALL SELECT user_id, dt FROM student_feed WHERE kind IN ('exam', 'math') AND result_num > 0
  ) WHERE student_id IS NOT NULL AND day <= DATE '2016-12-01'
),
marked AS (
  SELECT *, coalesce(day - lag(day) OVER w > 1, true) AS new FROM days WINDOW w AS (PARTITION BY student_id ORDER BY day)
),
numbered AS (
  SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY student_id ORDER BY day) AS streak FROM marked
),
streaks AS (
  SELECT student_id, min(day) AS first, max(day) AS last, count(*) AS length FROM numbered GROUP BY student_id, streak
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY length DESC, first) AS place FROM streaks)
SELECT student_id, CAST(sum(length) AS BIGINT) AS practice_days,
       coalesce(max(length) FILTER (WHERE last = DATE '2016-12-01'), 0) AS current_streak,
       max(length) AS longest_streak, min(first) FILTER (WHERE place = 1) AS longest_start
FROM ranked GROUP BY student_id
