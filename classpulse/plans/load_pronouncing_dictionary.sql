-- Pronouncing-dictionary entries: headword, variant number and phones without stress digits.
WITH dict_lines AS (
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
)
SELECT word, variant, phones FROM dictionary
