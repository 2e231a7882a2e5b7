WITH tc AS (SELECT name, word, counts FROM term_counts WHERE name <> 'global'),
stats AS (
  SELECT word, count(DISTINCT name) AS df, CAST(sum(counts) AS BIGINT) AS total FROM tc GROUP BY word),
scores AS (
  SELECT t.name, t.word, CAST(t.counts AS DOUBLE) / s.df AS tfidf FROM tc t JOIN stats s USING (word)
  UNION ALL
  SELECT 'global' AS name, word, CAST(total AS DOUBLE) / df AS tfidf FROM stats),
ranked AS (
  SELECT name, word, tfidf,
         CAST(row_number() OVER (PARTITION BY name ORDER BY tfidf DESC, word ASC) AS INTEGER) AS rank
  FROM scores)
SELECT name, word, tfidf / max(tfidf) OVER (PARTITION BY name) AS weight, rank FROM ranked WHERE rank <= 200
