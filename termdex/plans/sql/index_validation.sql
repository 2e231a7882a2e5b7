WITH r AS (
  SELECT name, word, counts, count(*) OVER (PARTITION BY name, word) AS n FROM term_counts),
v AS (
  SELECT name, word, counts, 'reserved' AS reason FROM r WHERE name = 'global'
  UNION ALL SELECT name, word, counts, 'empty_name' FROM r WHERE name = ''
  UNION ALL SELECT name, word, counts, 'not_a_token' FROM r
    WHERE NOT regexp_full_match(word, '[\p{L}\p{N}_]{4,}') OR lower(word) <> word
  UNION ALL SELECT name, word, counts, 'bad_count' FROM r WHERE counts < 1
  UNION ALL SELECT name, word, counts, 'repeat' FROM r WHERE n > 1)
SELECT name, word, counts, reason FROM v
