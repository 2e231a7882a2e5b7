WITH tc AS (SELECT name, word, counts FROM term_counts WHERE name <> 'global')
SELECT name, word, counts FROM tc UNION ALL SELECT 'global', word, CAST(sum(counts) AS BIGINT) FROM tc GROUP BY word
