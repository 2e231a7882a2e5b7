WITH tc AS (SELECT name, word, counts FROM term_counts WHERE name <> 'global')
SELECT DISTINCT name FROM tc UNION ALL SELECT 'global' WHERE EXISTS (SELECT 1 FROM tc)
