-- Exam practice of each student from 2016-05-30 to 2016-12-01.
SELECT user_id, count(*) AS afenti_exam_act_day,
       CAST(sum(result_num) AS BIGINT) AS afenti_exam_hw_num,
       CAST(sum(right_num) AS BIGINT) AS afenti_exam_right_num,
       CAST(sum(right_num) AS DOUBLE) / nullif(sum(result_num), 0) AS afenti_exam_correctness
FROM student_feed
WHERE kind = 'exam' AND user_id IS NOT NULL AND dt BETWEEN DATE '2016-05-30' AND DATE '2016-12-01'
GROUP BY user_id
