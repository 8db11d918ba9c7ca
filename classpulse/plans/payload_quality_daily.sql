-- Per day and scoring mode: oral attempts, those whose payload lacks one of the four metrics, and their share.
WITH parsed AS (
  SELECT dt, voicescoringmode, oraldetails,
         TRY_CAST(regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])integrity(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') AS DOUBLE) AS integrity,
         TRY_CAST(regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])pronunciation(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') AS DOUBLE) AS pronunciation,
         TRY_CAST(regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])fluency(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') AS DOUBLE) AS fluency,
         TRY_CAST(regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])macScore(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') AS DOUBLE) AS macscore
  FROM oral_results
)
SELECT dt, voicescoringmode, count(*) AS attempts,
       count(*) FILTER (WHERE oraldetails IS NULL OR integrity IS NULL OR pronunciation IS NULL OR fluency IS NULL OR macscore IS NULL) AS unparsable,
       count(*) FILTER (WHERE oraldetails IS NULL OR integrity IS NULL OR pronunciation IS NULL OR fluency IS NULL OR macscore IS NULL) / count(*) AS unparsable_share
FROM parsed GROUP BY dt, voicescoringmode
