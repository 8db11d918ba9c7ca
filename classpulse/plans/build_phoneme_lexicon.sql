-- Each lexicon phrase's sorted set of IPA phonemes, keyed by the unquoted, trimmed phrase.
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
cleaned AS (SELECT t AS text FROM c11 WHERE NOT contains(t, 'bow')),
singletons AS (SELECT text FROM cleaned GROUP BY text HAVING count(*) = 1),
candidates AS (
  SELECT translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM singletons
  WHERE length(text) >= 2 AND NOT contains(text, '.')
),
dict_lines AS (
  SELECT line FROM pron_dict
  WHERE line IS NOT NULL AND NOT starts_with(line, ';;;') AND NOT regexp_matches(line, '^\s*$')
),
dict_parts AS (
  SELECT regexp_extract(line, '^([^ \t]*)', 1) AS head,
         regexp_extract(line, '^[^ \t]*[ \t]+(.*)$', 1) AS rest
  FROM dict_lines
),
dictionary AS (
  SELECT translate(regexp_replace(head, '\(\d+\)$', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word,
         coalesce(TRY_CAST(regexp_extract(head, '\((\d+)\)$', 1) AS INTEGER), 0) AS variant,
         list_filter(list_transform(string_split_regex(rest, '[ \t]+'),
                                    lambda x: regexp_replace(x, '[0-9]', '', 'g')), lambda x: x <> '') AS phones
  FROM dict_parts
),
tok_lists AS (
  SELECT text AS text, string_split(replace(text, '"', ''), ' ') AS parts FROM (SELECT DISTINCT text FROM candidates) WHERE text IS NOT NULL
),
tokens_all AS (
  SELECT text, CAST(pos - 1 AS INTEGER) AS pos,
         translate(regexp_replace(part, '[^A-Za-z]', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
  FROM (SELECT text, unnest(parts) AS part, generate_subscripts(parts, 1) AS pos FROM tok_lists)
),
ipa_map(phone, sym) AS (VALUES ('AA', 'ɑ'), ('AE', 'æ'), ('AH', 'ə'), ('AO', 'ɔ'), ('AW', 'aʊ'), ('AY', 'aɪ'), ('EH', 'ɛ'), ('ER', 'ər'), ('EY', 'e'), ('IH', 'ɪ'), ('IY', 'i'), ('OW', 'oʊ'), ('OY', 'ɔɪ'), ('UH', 'ʊ'), ('UW', 'u'), ('CH', 'ʧ'), ('DH', 'ð'), ('HH', 'h'), ('JH', 'ʤ'), ('NG', 'ŋ'), ('SH', 'ʃ'), ('TH', 'θ'), ('ZH', 'ʒ'), ('Y', 'j'), ('B', 'b'), ('D', 'd'), ('F', 'f'), ('G', 'g'), ('K', 'k'), ('L', 'l'), ('M', 'm'), ('N', 'n'), ('P', 'p'), ('R', 'r'), ('S', 's'), ('T', 't'), ('V', 'v'), ('W', 'w'), ('Z', 'z')),
dict0 AS (SELECT word, phones FROM dictionary WHERE variant = 0),
looked AS (
  SELECT t.text, t.pos, d.phones FROM tokens_all t
  JOIN dict0 d ON d.word = t.token AND t.token <> '' AND t.token <> 'a'
),
phone_rows AS (
  SELECT text, pos, idx, ph FROM (
    SELECT text, pos, unnest(phones) AS ph, generate_subscripts(phones, 1) AS idx FROM looked
  )
),
sym_rows AS (
  SELECT p.text, p.pos, p.idx, m.sym FROM phone_rows p JOIN ipa_map m ON m.phone = p.ph
  UNION ALL
  SELECT text, pos, 0 AS idx, 'ə' AS sym FROM tokens_all WHERE token = 'a'
),
transcribed AS (
  SELECT l.text, coalesce(list(s.sym ORDER BY s.pos, s.idx) FILTER (WHERE s.sym IS NOT NULL), []::VARCHAR[]) AS ipa
  FROM tok_lists l LEFT JOIN sym_rows s ON s.text = l.text
  GROUP BY l.text
),
lexicon AS (
  SELECT word, min(phonemes) AS phonemes FROM (
    SELECT regexp_replace(replace(text, '"', ''), '^ +| +$', '', 'g') AS word,
           list_sort(list_distinct(ipa)) AS phonemes
    FROM transcribed
  ) GROUP BY word
)
SELECT word, phonemes FROM lexicon
