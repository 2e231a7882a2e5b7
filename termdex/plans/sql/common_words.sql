WITH tc AS (SELECT name, word, counts FROM term_counts WHERE name <> 'global'),
n AS (SELECT count(DISTINCT name) AS n FROM tc),
d AS (SELECT word, count(DISTINCT name) AS df FROM tc GROUP BY word)
SELECT word, df, CAST(df AS DOUBLE) / (SELECT n FROM n) AS doc_share FROM d WHERE df >= 0.5 * (SELECT n FROM n)
