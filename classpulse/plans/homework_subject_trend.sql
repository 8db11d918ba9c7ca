-- Weekly (Monday) homework rows, distinct students and mean score per subject of current homework.
SELECT CAST(date_trunc('week', homeworkcreateat) AS DATE) AS week, subjectid,
       count(*) AS homeworks, count(DISTINCT studentid) AS students, avg(avgscore) AS mean_score
FROM homework
WHERE dp = 'ACTIVE' AND subjectid IS NOT NULL
GROUP BY 1, 2
