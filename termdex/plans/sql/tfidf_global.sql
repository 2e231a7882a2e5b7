WITH tc AS (SELECT name, word, counts FROM term_counts WHERE name <> 'global')
SELECT word, CAST(sum(counts) AS BIGINT) AS counts, count(DISTINCT name) AS df, CAST(sum(counts) AS DOUBLE) / count(DISTINCT name) AS tfidf FROM tc GROUP BY word
