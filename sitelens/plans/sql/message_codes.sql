-- the leading field of each message and its integer value
SELECT code_text,
  CASE WHEN regexp_full_match(code_text, '[+-]?[0-9]+') THEN TRY_CAST(code_text AS INTEGER) END AS code_op
FROM (SELECT CASE WHEN value IS NOT NULL THEN split_part(decode(value), ';', 1) END AS code_text FROM carrier_messages)
