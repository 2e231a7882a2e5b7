WITH tc AS (SELECT name, word, counts FROM term_counts WHERE name <> 'global'),
d AS (SELECT word, count(DISTINCT name) AS df, min(name) AS name, max(counts) AS counts FROM tc GROUP BY word)
SELECT word, name, counts FROM d WHERE df = 1
