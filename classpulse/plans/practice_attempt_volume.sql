-- Attempts, distinct users and valid attempts per day and practice type.
WITH parsed AS (
  SELECT userid, practiceid, categoryid, questiondocid, oraldetails, voicescoringmode, dt,
         TRY_CAST(CASE WHEN regexp_matches(oraldetails, '(?:^|[^A-Za-z0-9_])integrity(?:=|":)') THEN regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])integrity(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') END AS DOUBLE) AS integrity,
         TRY_CAST(CASE WHEN regexp_matches(oraldetails, '(?:^|[^A-Za-z0-9_])pronunciation(?:=|":)') THEN regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])pronunciation(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') END AS DOUBLE) AS pronunciation,
         TRY_CAST(CASE WHEN regexp_matches(oraldetails, '(?:^|[^A-Za-z0-9_])fluency(?:=|":)') THEN regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])fluency(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') END AS DOUBLE) AS fluency,
         TRY_CAST(CASE WHEN regexp_matches(oraldetails, '(?:^|[^A-Za-z0-9_])macScore(?:=|":)') THEN regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])macScore(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') END AS DOUBLE) AS macscore,
         CASE WHEN regexp_matches(oraldetails, '(?:^|[^A-Za-z0-9_])audio(?:=|":)') THEN regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])audio(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') END AS audio
  FROM oral_results
  WHERE TRUE
)
SELECT dt, practiceid, count(*) AS attempts, count(DISTINCT userid) AS users,
       count(*) FILTER (WHERE (practiceid IN (13, 28, 43, 61, 77, 89, 114) AND voicescoringmode = 'Normal'
        AND integrity > 1 AND pronunciation > 1 AND fluency > 1 AND macscore > 1)) AS valid
FROM parsed GROUP BY dt, practiceid
