WITH tc AS (SELECT name, word, counts FROM term_counts WHERE name <> 'global'),
d AS (SELECT word, count(DISTINCT name) AS df FROM tc GROUP BY word),
s AS (SELECT t.name, t.word, CAST(t.counts AS DOUBLE) / d.df AS tfidf FROM tc t JOIN d USING (word)),
r AS (SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY tfidf DESC, name ASC) AS INTEGER) AS rank, name, tfidf FROM s)
SELECT word, rank, name, tfidf FROM r WHERE rank <= 10
