-- Distinct days with an UsaAdventure log row per student over the 181 days ending 2016-12-01.
SELECT userid, count(DISTINCT dt) AS usa_act_day FROM app_log
WHERE appkey = 'UsaAdventure' AND userid IS NOT NULL
  AND dt BETWEEN CAST(DATE '2016-12-01' - INTERVAL 180 DAY AS DATE) AND DATE '2016-12-01'
GROUP BY userid
