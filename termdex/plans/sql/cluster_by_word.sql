WITH tc AS (SELECT name, word, counts FROM term_counts WHERE name <> 'global')
SELECT name, word, counts FROM tc
