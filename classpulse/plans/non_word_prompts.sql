-- Lightly cleaned prompt lines without two adjacent letters.
WITH questions AS (
  SELECT DISTINCT doc_id, practice_type_ids, text FROM (
    SELECT doc_id, practice_type_ids,
           json_extract_string(CASE WHEN json_valid(content) THEN content END,
                               '$.sub_contents[0].oral_dict.options[0].text') AS text
    FROM question_bank
    WHERE dp = 'ACTIVE' AND practice_type_ids IN ('[13,28,43,61,77,89]', '[114]')
  ) WHERE text IS NOT NULL
),
texts AS (SELECT DISTINCT text FROM questions),
n1 AS (SELECT regexp_replace(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,!?…]', '', 'g') AS t FROM texts),
n2 AS (SELECT regexp_replace(t, '^[ \t]+', '') AS t FROM n1 WHERE NOT regexp_matches(t, '[0-9]'))
SELECT t AS text FROM n2 WHERE NOT regexp_matches(t, '[a-z]{2}')
