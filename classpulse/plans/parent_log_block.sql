-- Parent-app operation counts per user over the 181 days ending 2016-12-01.
SELECT userid AS log_parent_id,
       count(*) FILTER (WHERE op IN ('math_done_flower', 'en_done_flower', 'class_chat_new_flower_click')) AS flower,
       count(*) FILTER (WHERE op IN ('o_3S1az3Yx', 'o_cMuQDIW0')) AS artical,
       count(*) FILTER (WHERE op IN ('o_7Rt7UDIv', 'o_f5o8EwRV', 'o_p3bJAcfv', 'o_XQMBZ7v0', 'o_2rLJ1sSA', 'o_g8tKpVab', 'o_9xSoF4fp', 'o_8Buic6BH', 'o_0nZdJeML', 'o_jyVQtQfi', 'o_evLqCAFq')) AS walkman
FROM app_log
WHERE dt BETWEEN CAST(DATE '2016-12-01' - INTERVAL 180 DAY AS DATE) AND DATE '2016-12-01'
  AND appkey IN ('parent_android', 'parent_ios')
GROUP BY userid
