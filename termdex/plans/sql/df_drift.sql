WITH tc AS (SELECT name, word, counts FROM term_counts WHERE name <> 'global'),
a AS (SELECT word, count(DISTINCT name) AS actual_df FROM tc GROUP BY word)
SELECT coalesce(s.word, a.word) AS word, s.df AS stored_df, a.actual_df
FROM df_snapshot s FULL OUTER JOIN a ON s.word = a.word
WHERE s.df IS DISTINCT FROM a.actual_df
