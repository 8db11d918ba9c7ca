-- Current oral prompt texts after the twelve ordered cleaning rules.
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
c1 AS (SELECT text AS t FROM texts WHERE NOT regexp_matches(text, '[0-9]')),
c2 AS (SELECT translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t FROM c1),
c3 AS (SELECT regexp_replace(t, '[.,?!:…=]', '', 'g') AS t FROM c2),
c4 AS (SELECT t FROM c3 WHERE NOT (length(t) = 2 AND substr(t, 1, 1) = substr(t, 2, 1)
                                   AND regexp_matches(substr(t, 1, 1), '^[\p{L}\p{Nd}_]$'))),
c5 AS (SELECT t FROM c4 WHERE NOT (length(t) = 3 AND substr(t, 1, 1) = substr(t, 3, 1)
                                   AND regexp_matches(substr(t, 1, 1), '^[\p{L}\p{Nd}_]$')
                                   AND regexp_matches(substr(t, 2, 1), '^\s$'))),
c6 AS (SELECT regexp_replace(t, '^ +| +$', '', 'g') AS t FROM c5),
c7 AS (SELECT replace(t, '  ', ' ') AS t FROM c6),
c8 AS (SELECT t FROM c7 WHERE NOT regexp_matches(t, ' [a-z]$')),
c9 AS (SELECT t FROM c8 WHERE NOT regexp_matches(t, '^[b-z] ')),
c10 AS (SELECT t FROM c9 WHERE NOT regexp_matches(t, ' [\p{L}\p{Nd}_] ')),
c11 AS (SELECT replace(t, '  ', ' ') AS t FROM c10),
cleaned AS (SELECT t AS text FROM c11 WHERE NOT contains(t, 'bow'))
SELECT text FROM cleaned
