-- Distinct current gold and ticket balances per student, from wrapped or bare JSON whole numbers.
WITH s AS (
  SELECT id, CASE WHEN json_valid(wealth) THEN wealth END AS w FROM accounts
  WHERE dp = 'ACTIVE' AND user_type = 1
)
SELECT DISTINCT id AS user_id,
       coalesce(TRY_CAST(json_extract_string(w, '$.gold."$numberLong"') AS BIGINT),
                CASE WHEN json_type(w, '$.gold') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                     THEN TRY_CAST(json_extract_string(w, '$.gold') AS BIGINT) END) AS gold_num,
       coalesce(TRY_CAST(json_extract_string(w, '$.ticket."$numberLong"') AS BIGINT),
                CASE WHEN json_type(w, '$.ticket') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                     THEN TRY_CAST(json_extract_string(w, '$.ticket') AS BIGINT) END) AS ticket_num
FROM s
