WITH tc AS (SELECT name, word, counts FROM term_counts WHERE name <> 'global')
SELECT word, count(DISTINCT name) AS df FROM tc GROUP BY word
