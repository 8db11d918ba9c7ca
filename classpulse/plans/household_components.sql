-- Connected components of the current parent-child links: each person with the smallest id and the size of its component.
WITH RECURSIVE edges AS (
  SELECT parent_id AS src, student_id AS dst FROM family_links WHERE dp = 'ACTIVE'
  UNION
  SELECT student_id AS src, parent_id AS dst FROM family_links WHERE dp = 'ACTIVE'
), reach(node, other) AS (
  SELECT src, src FROM edges
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other
), comp AS (
  SELECT node, min(other) AS household_id FROM reach GROUP BY node
)
SELECT node AS person_id, household_id,
       CAST(count(*) OVER (PARTITION BY household_id) AS BIGINT) AS household_size
FROM comp
