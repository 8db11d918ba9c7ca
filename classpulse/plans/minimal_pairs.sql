-- Pairs of prompt words whose pronunciations differ in one sound.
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
ipa_map(phone, sym) AS (VALUES ('AA', 'ɑ'), ('AE', 'æ'), ('AH', 'ə'), ('AO', 'ɔ'), ('AW', 'aʊ'), ('AY', 'aɪ'), ('EH', 'ɛ'), ('ER', 'ər'), ('EY', 'e'), ('IH', 'ɪ'), ('IY', 'i'), ('OW', 'oʊ'), ('OY', 'ɔɪ'), ('UH', 'ʊ'), ('UW', 'u'), ('CH', 'ʧ'), ('DH', 'ð'), ('HH', 'h'), ('JH', 'ʤ'), ('NG', 'ŋ'), ('SH', 'ʃ'), ('TH', 'θ'), ('ZH', 'ʒ'), ('Y', 'j'), ('B', 'b'), ('D', 'd'), ('F', 'f'), ('G', 'g'), ('K', 'k'), ('L', 'l'), ('M', 'm'), ('N', 'n'), ('P', 'p'), ('R', 'r'), ('S', 's'), ('T', 't'), ('V', 'v'), ('W', 'w'), ('Z', 'z')),
words AS (
  SELECT DISTINCT translate(regexp_replace(part, '[^A-Za-z]', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
  FROM (SELECT unnest(string_split(text, ' ')) AS part FROM texts)
),
symbol_map AS (SELECT map(list(phone ORDER BY phone), list(sym ORDER BY phone)) AS symbols FROM ipa_map),
spoken AS (
  SELECT DISTINCT w.word, list_filter(list_transform(d.phones, lambda p: m.symbols[p]), lambda s: s IS NOT NULL) AS ipa
  FROM words w JOIN dictionary d ON d.word = w.word AND d.variant = 0 CROSS JOIN symbol_map m WHERE w.word NOT IN ('', 'a')
  UNION ALL SELECT word, ['ə'] FROM words WHERE word = 'a'
),
pairs AS (
  SELECT a.word AS word_a, b.word AS word_b, a.ipa AS ipa_a, b.ipa AS ipa_b,
         list_filter(range(1, len(a.ipa) + 1), lambda i: a.ipa[i] <> b.ipa[i]) AS places
  FROM spoken a JOIN spoken b ON len(a.ipa) = len(b.ipa) AND a.word < b.word
)
SELECT DISTINCT word_a, word_b, CAST(places[1] - 1 AS INTEGER) AS position, ipa_a[places[1]] AS phoneme_a, ipa_b[places[1]] AS phoneme_b
FROM pairs WHERE len(places) = 1
