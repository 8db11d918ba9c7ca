-- Current game-ledger rows naming the arena, levels or the avatar, over the 181 days ending on 2016-12-01.
SELECT user_id AS player_id,
       count(*) FILTER (WHERE comment LIKE '%竞技%') AS combat_num,
       count(*) FILTER (WHERE comment LIKE '%闯关%') AS pass_num,
       count(*) FILTER (WHERE comment LIKE '%形象%') AS form_num
FROM student_feed
WHERE kind = 'ledger' AND dp = 'ACTIVE'
  AND CAST(created_at AS DATE) BETWEEN CAST(DATE '2016-12-01' - INTERVAL 180 DAY AS DATE) AND DATE '2016-12-01'
GROUP BY user_id
