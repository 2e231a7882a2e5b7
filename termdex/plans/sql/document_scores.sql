WITH tc AS (SELECT name, word, counts FROM term_counts WHERE name <> 'global'),
stats AS (
  SELECT word, count(DISTINCT name) AS df, CAST(sum(counts) AS BIGINT) AS total FROM tc GROUP BY word),
scores AS (
  SELECT t.name, t.word, CAST(t.counts AS DOUBLE) / s.df AS tfidf FROM tc t JOIN stats s USING (word)
  UNION ALL
  SELECT 'global' AS name, word, CAST(total AS DOUBLE) / df AS tfidf FROM stats),
p AS (SELECT name FROM tc GROUP BY name ORDER BY count(*) DESC, name ASC LIMIT 1)
SELECT word, tfidf FROM scores WHERE name = (SELECT name FROM p)
