WITH tc AS (SELECT name, word, counts FROM term_counts WHERE name <> 'global'),
d AS (SELECT word, count(DISTINCT name) AS df FROM tc GROUP BY word)
SELECT (SELECT count(DISTINCT name) FROM tc) AS documents,
       CAST(coalesce((SELECT sum(counts) FROM tc), 0) AS BIGINT) AS tokens,
       (SELECT count(*) FROM d) AS distinct_words,
       coalesce((SELECT max(df) FROM d), 0) AS max_df,
       (SELECT count(*) FROM d WHERE df = 1) AS hapax_words
