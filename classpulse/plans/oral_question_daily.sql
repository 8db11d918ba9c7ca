-- Current oral prompts of the question bank as the 2016-12-01 partition.
WITH questions AS (
  SELECT DISTINCT doc_id, practice_type_ids, text FROM (
    SELECT doc_id, practice_type_ids,
           json_extract_string(CASE WHEN json_valid(content) THEN content END,
                               '$.sub_contents[0].oral_dict.options[0].text') AS text
    FROM question_bank
    WHERE dp = 'ACTIVE' AND practice_type_ids IN ('[13,28,43,61,77,89]', '[114]')
  ) WHERE text IS NOT NULL
)
SELECT doc_id, practice_type_ids, text, DATE '2016-12-01' AS dt FROM questions
