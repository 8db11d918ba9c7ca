-- Valid oral attempts with their prompt text for every day from 2016-06-01 to 2016-12-31.
WITH questions AS (
  SELECT DISTINCT doc_id, practice_type_ids, text FROM (
    SELECT doc_id, practice_type_ids,
           json_extract_string(CASE WHEN json_valid(content) THEN content END,
                               '$.sub_contents[0].oral_dict.options[0].text') AS text
    FROM question_bank
    WHERE dp = 'ACTIVE' AND practice_type_ids IN ('[13,28,43,61,77,89]', '[114]')
  ) WHERE text IS NOT NULL
),
parsed AS (
  SELECT userid, practiceid, categoryid, questiondocid, oraldetails, voicescoringmode, dt,
         TRY_CAST(CASE WHEN regexp_matches(oraldetails, '(?:^|[^A-Za-z0-9_])integrity(?:=|":)') THEN regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])integrity(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') END AS DOUBLE) AS integrity,
         TRY_CAST(CASE WHEN regexp_matches(oraldetails, '(?:^|[^A-Za-z0-9_])pronunciation(?:=|":)') THEN regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])pronunciation(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') END AS DOUBLE) AS pronunciation,
         TRY_CAST(CASE WHEN regexp_matches(oraldetails, '(?:^|[^A-Za-z0-9_])fluency(?:=|":)') THEN regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])fluency(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') END AS DOUBLE) AS fluency,
         TRY_CAST(CASE WHEN regexp_matches(oraldetails, '(?:^|[^A-Za-z0-9_])macScore(?:=|":)') THEN regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])macScore(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') END AS DOUBLE) AS macscore,
         CASE WHEN regexp_matches(oraldetails, '(?:^|[^A-Za-z0-9_])audio(?:=|":)') THEN regexp_replace(regexp_extract(oraldetails, '(?:^|[^A-Za-z0-9_])audio(?:=|":)([^,}\]]*)', 1), '[ "]', '', 'g') END AS audio
  FROM oral_results
  WHERE dt BETWEEN DATE '2016-06-01' AND DATE '2016-12-31'
),
scores AS (
  SELECT p.userid, p.practiceid, p.categoryid, p.questiondocid, p.integrity, p.pronunciation,
         p.fluency, p.macscore, p.audio, q.text, p.dt
  FROM parsed p JOIN questions q ON q.doc_id = p.questiondocid
  WHERE (practiceid IN (13, 28, 43, 61, 77, 89, 114) AND voicescoringmode = 'Normal'
        AND integrity > 1 AND pronunciation > 1 AND fluency > 1 AND macscore > 1)
)
SELECT userid, practiceid, categoryid, questiondocid, integrity, pronunciation, fluency, macscore, audio, text, dt FROM scores
