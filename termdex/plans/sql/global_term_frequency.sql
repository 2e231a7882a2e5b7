WITH tc AS (SELECT name, word, counts FROM term_counts WHERE name <> 'global')
SELECT word, CAST(sum(counts) AS BIGINT) AS counts FROM tc GROUP BY word
