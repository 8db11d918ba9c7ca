-- Per student, 2016-12-01 log rows in each of the 14 learning apps and the number of distinct apps used.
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
