-- The 2016-12-01 attempts, parsed, flagged when the payload lacks one of the four metrics.
WITH parsed AS (
  SELECT userid, practiceid, categoryid, questiondocid, oraldetails, voicescoringmode, dt,
         TRY_CAST(CASE WHEN regexp_matches(oraldetails, '(?:^|[^A-Za-z0-9_])integrity(?:=|":)') THEN regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])integrity(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') END AS DOUBLE) AS integrity,
         TRY_CAST(CASE WHEN regexp_matches(oraldetails, '(?:^|[^A-Za-z0-9_])pronunciation(?:=|":)') THEN regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])pronunciation(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') END AS DOUBLE) AS pronunciation,
         TRY_CAST(CASE WHEN regexp_matches(oraldetails, '(?:^|[^A-Za-z0-9_])fluency(?:=|":)') THEN regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])fluency(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') END AS DOUBLE) AS fluency,
         TRY_CAST(CASE WHEN regexp_matches(oraldetails, '(?:^|[^A-Za-z0-9_])macScore(?:=|":)') THEN regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])macScore(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') END AS DOUBLE) AS macscore,
         CASE WHEN regexp_matches(oraldetails, '(?:^|[^A-Za-z0-9_])audio(?:=|":)') THEN regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])audio(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') END AS audio
  FROM oral_results
  WHERE dt = DATE '2016-12-01'
)
SELECT userid, practiceid, questiondocid, oraldetails, integrity, pronunciation, fluency, macscore,
       (oraldetails IS NULL OR integrity IS NULL OR pronunciation IS NULL OR fluency IS NULL OR macscore IS NULL) AS quarantined
FROM parsed
