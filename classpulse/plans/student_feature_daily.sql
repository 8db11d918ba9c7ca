-- The wide student table of 2016-12-01: eligible students left-joined to app, homework, practice and game blocks.
WITH pop AS (
SELECT DISTINCT id AS student_id FROM accounts
WHERE dp = 'ACTIVE' AND user_type = 1 AND first_hw_time <= TIMESTAMP '2016-12-01 00:00:00'
), apps AS (
SELECT userid AS user_id,
       count(*) FILTER (WHERE appkey = 'A17ZYSPG') AS A17ZYSPG,
       count(*) FILTER (WHERE appkey = 'AfentiChinese') AS AfentiChinese,
       count(*) FILTER (WHERE appkey = 'AfentiExam') AS AfentiExam,
       count(*) FILTER (WHERE appkey = 'AfentiMath') AS AfentiMath,
       count(*) FILTER (WHERE appkey = 'GreatAdventure') AS GreatAdventure,
       count(*) FILTER (WHERE appkey = 'PetsWar') AS PetsWar,
       count(*) FILTER (WHERE appkey = 'SanguoDmz') AS SanguoDmz,
       count(*) FILTER (WHERE appkey = 'Stem101') AS Stem101,
       count(*) FILTER (WHERE appkey = 'TravelAmerica') AS TravelAmerica,
       count(*) FILTER (WHERE appkey = 'UsaAdventure') AS UsaAdventure,
       count(*) FILTER (WHERE appkey = 'Walker') AS Walker,
       count(*) FILTER (WHERE appkey = 'WalkerElf') AS WalkerElf,
       count(*) FILTER (WHERE appkey = 'WukongPinyin') AS WukongPinyin,
       count(*) FILTER (WHERE appkey = 'WukongShizi') AS WukongShizi,
       count(DISTINCT appkey) AS category_sum
FROM app_log
WHERE dt = DATE '2016-12-01' AND userid IS NOT NULL AND appkey NOT IN ('parent_android', 'parent_ios')
GROUP BY userid
), scores AS (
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
), days AS (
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
), exam AS (
SELECT user_id, count(*) AS afenti_exam_act_day,
       CAST(sum(result_num) AS BIGINT) AS afenti_exam_hw_num,
       CAST(sum(right_num) AS BIGINT) AS afenti_exam_right_num,
       CAST(sum(right_num) AS DOUBLE) / nullif(sum(result_num), 0) AS afenti_exam_correctness
FROM student_feed
WHERE kind = 'exam' AND user_id IS NOT NULL AND dt BETWEEN DATE '2016-05-30' AND DATE '2016-12-01'
GROUP BY user_id
), math AS (
SELECT user_id, count(*) AS afenti_math_act_day, CAST(sum(result_num) AS BIGINT) AS afenti_math_hw_num
FROM student_feed
WHERE kind = 'math' AND user_id IS NOT NULL
  AND dt BETWEEN CAST(DATE '2016-12-01' - INTERVAL 180 DAY AS DATE) AND DATE '2016-12-01'
GROUP BY user_id
), ledger AS (
SELECT user_id AS player_id,
       count(*) FILTER (WHERE comment LIKE '%竞技%') AS combat_num,
       count(*) FILTER (WHERE comment LIKE '%闯关%') AS pass_num,
       count(*) FILTER (WHERE comment LIKE '%形象%') AS form_num
FROM student_feed
WHERE kind = 'ledger' AND dp = 'ACTIVE'
  AND CAST(created_at AS DATE) BETWEEN CAST(DATE '2016-12-01' - INTERVAL 180 DAY AS DATE) AND DATE '2016-12-01'
GROUP BY user_id
), game AS (
SELECT userid, count(DISTINCT dt) AS usa_act_day FROM app_log
WHERE appkey = 'UsaAdventure' AND userid IS NOT NULL
  AND dt BETWEEN CAST(DATE '2016-12-01' - INTERVAL 180 DAY AS DATE) AND DATE '2016-12-01'
GROUP BY userid
), wealth AS (
WITH s AS (
  SELECT id, CASE WHEN json_valid(wealth) THEN wealth END AS w FROM accounts
  WHERE dp = 'ACTIVE' AND user_type = 1
)
SELECT DISTINCT id AS user_id,
       coalesce(TRY_CAST(json_extract_string(w, '$.gold."$numberLong"') AS BIGINT),
                CASE WHEN json_type(w, '$.gold') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                     THEN TRY_CAST(json_extract_string(w, '$.gold') AS BIGINT) END) AS gold_num,
       coalesce(TRY_CAST(json_extract_string(w, '$.ticket."$numberLong"') AS BIGINT),
                CASE WHEN json_type(w, '$.ticket') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                     THEN TRY_CAST(json_extract_string(w, '$.ticket') AS BIGINT) END) AS ticket_num
FROM s
)
SELECT pop.student_id,
       apps.A17ZYSPG, apps.AfentiChinese, apps.AfentiExam, apps.AfentiMath, apps.GreatAdventure, apps.PetsWar, apps.SanguoDmz, apps.Stem101, apps.TravelAmerica, apps.UsaAdventure, apps.Walker, apps.WalkerElf, apps.WukongPinyin, apps.WukongShizi, apps.category_sum,
       scores.chinese_hw_score, scores.math_hw_score, scores.english_hw_score,
       scores.chinese_hw_finish_num, scores.math_hw_finish_num, scores.english_hw_finish_num,
       days.math_hw_day, days.chinese_hw_day, days.english_hw_day,
       days.math_hw_num, days.chinese_hw_num, days.english_hw_num,
       exam.* EXCLUDE (user_id), math.* EXCLUDE (user_id),
       game.usa_act_day, wealth.gold_num, wealth.ticket_num, ledger.* EXCLUDE (player_id),
       DATE '2016-12-01' AS dt
FROM pop
LEFT JOIN apps ON pop.student_id = apps.user_id
LEFT JOIN scores ON pop.student_id = scores.studentid
LEFT JOIN days ON pop.student_id = days.student_id
LEFT JOIN exam ON pop.student_id = exam.user_id
LEFT JOIN math ON pop.student_id = math.user_id
LEFT JOIN ledger ON pop.student_id = ledger.player_id
LEFT JOIN game ON pop.student_id = game.userid
LEFT JOIN wealth ON pop.student_id = wealth.user_id
