-- Ten parent-app click counters per user summed over the 181 days ending 2016-12-01, NULL as 0.
SELECT user_id AS click_parent_id,
       CAST(sum(coalesce(mess_tab_click, 0)) AS BIGINT) AS mess_tab_sum,
       CAST(sum(coalesce(grow_tab_click, 0)) AS BIGINT) AS grow_tab_sum,
       CAST(sum(coalesce(study_tab_click, 0)) AS BIGINT) AS study_tab_sum,
       CAST(sum(coalesce(edu_tab_click, 0)) AS BIGINT) AS edu_tab_sum,
       CAST(sum(coalesce(chat_click, 0)) AS BIGINT) AS chat_sum,
       CAST(sum(coalesce(edu_artical_click, 0)) AS BIGINT) AS edu_article_sum,
       CAST(sum(coalesce(select_artical_click, 0)) AS BIGINT) AS select_article_sum,
       CAST(sum(coalesce(sys_mess_click, 0)) AS BIGINT) AS sys_mess_sum,
       CAST(sum(coalesce(growth_task_click, 0)) AS BIGINT) AS growth_task_sum,
       CAST(sum(coalesce(develop_click, 0)) AS BIGINT) AS develop_sum
FROM parent_clicks
WHERE dt BETWEEN CAST(DATE '2016-12-01' - INTERVAL 180 DAY AS DATE) AND DATE '2016-12-01'
GROUP BY user_id
