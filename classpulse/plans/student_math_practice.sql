-- Math practice of each student over the 181 days ending on 2016-12-01.
SELECT user_id, count(*) AS afenti_math_act_day, CAST(sum(result_num) AS BIGINT) AS afenti_math_hw_num
FROM student_feed
WHERE kind = 'math' AND user_id IS NOT NULL
  AND dt BETWEEN CAST(DATE '2016-12-01' - INTERVAL 180 DAY AS DATE) AND DATE '2016-12-01'
GROUP BY user_id
