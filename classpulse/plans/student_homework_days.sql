-- Per student, distinct finishing days and distinct finished homework per subject over the 181 days ending 2016-12-01.
WITH done AS (
  SELECT studentid, subjectid, homework_id, CAST(finished_at AS DATE) AS day FROM homework
  WHERE finished_at IS NOT NULL
)
SELECT studentid AS student_id,
       count(DISTINCT day) FILTER (WHERE subjectid = 102) AS math_hw_day,
       count(DISTINCT day) FILTER (WHERE subjectid = 101) AS chinese_hw_day,
       count(DISTINCT day) FILTER (WHERE subjectid = 103) AS english_hw_day,
       count(DISTINCT homework_id) FILTER (WHERE subjectid = 102) AS math_hw_num,
       count(DISTINCT homework_id) FILTER (WHERE subjectid = 101) AS chinese_hw_num,
       count(DISTINCT homework_id) FILTER (WHERE subjectid = 103) AS english_hw_num
FROM done
WHERE day BETWEEN CAST(DATE '2016-12-01' - INTERVAL 180 DAY AS DATE) AND DATE '2016-12-01'
GROUP BY studentid
