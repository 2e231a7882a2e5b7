WITH tc AS (SELECT name, word, counts FROM term_counts WHERE name <> 'global'),
allc AS (SELECT name, word, counts FROM tc UNION ALL SELECT 'global', word, CAST(sum(counts) AS BIGINT) FROM tc GROUP BY word),
r AS (SELECT name, word, counts, CAST(row_number() OVER (PARTITION BY name ORDER BY counts DESC, word ASC) AS INTEGER) AS rank FROM allc)
SELECT name, word, counts, CAST(counts AS DOUBLE) / max(counts) OVER (PARTITION BY name) AS weight, rank FROM r WHERE rank <= 200
