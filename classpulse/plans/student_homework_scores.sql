-- Per student, mean score and count per subject of current homework created in the 181 days ending at midnight of 2016-12-01.
SELECT studentid,
       avg(avgscore) FILTER (WHERE subjectid = 101) AS chinese_hw_score,
       avg(avgscore) FILTER (WHERE subjectid = 102) AS math_hw_score,
       avg(avgscore) FILTER (WHERE subjectid = 103) AS english_hw_score,
       count(*) FILTER (WHERE subjectid = 101) AS chinese_hw_finish_num,
       count(*) FILTER (WHERE subjectid = 102) AS math_hw_finish_num,
       count(*) FILTER (WHERE subjectid = 103) AS english_hw_finish_num
FROM homework
WHERE dp = 'ACTIVE'
  AND homeworkcreateat >= TIMESTAMP '2016-12-01 00:00:00' - INTERVAL 180 DAY
  AND homeworkcreateat <= TIMESTAMP '2016-12-01 00:00:00'
GROUP BY studentid
