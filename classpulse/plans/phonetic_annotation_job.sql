-- September 2016 utterances with the IPA transcription of their text.
WITH utterances AS (
  SELECT userid, u.content AS content, TRY_CAST(u.score AS DOUBLE) AS score, u.voiceUrl AS url FROM (
    SELECT userid, unnest(from_json(detail, '[{"content":"VARCHAR","score":"VARCHAR","voiceUrl":"VARCHAR"}]')) AS u
    FROM result_details
    WHERE dt BETWEEN DATE '2016-09-01' AND DATE '2016-09-30'
      AND practiceid IN (13, 28, 43, 61, 77, 89, 115)
      AND json_valid(detail) AND json_type(detail) = 'ARRAY'
  )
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
  SELECT content AS text, string_split(replace(content, '"', ''), ' ') AS parts FROM (SELECT DISTINCT content FROM utterances) WHERE content IS NOT NULL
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
)
SELECT u.userid, u.content, u.score, u.url, t.ipa FROM utterances u LEFT JOIN transcribed t ON t.text = u.content
