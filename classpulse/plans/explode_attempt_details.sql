-- One row per utterance of the September 2016 oral exercises.
WITH utterances AS (
  SELECT userid, u.content AS content, TRY_CAST(u.score AS DOUBLE) AS score, u.voiceUrl AS url FROM (
    SELECT userid, unnest(from_json(detail, '[{"content":"VARCHAR","score":"VARCHAR","voiceUrl":"VARCHAR"}]')) AS u
    FROM result_details
    WHERE dt BETWEEN DATE '2016-09-01' AND DATE '2016-09-30'
      AND practiceid IN (13, 28, 43, 61, 77, 89, 115)
      AND json_valid(detail) AND json_type(detail) = 'ARRAY'
  )
)
SELECT userid, content, score, url FROM utterances
