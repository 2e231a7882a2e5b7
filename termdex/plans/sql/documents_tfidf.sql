WITH dwords AS (
  SELECT CAST(doc_id AS VARCHAR) AS name, doc_id AS seq,
         unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(text, 'İ', 'i̇', 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]{4,}')) AS word FROM documents),
dtf AS (SELECT name, any_value(seq) AS seq, word, count(*) AS counts FROM dwords GROUP BY name, word),
stats AS (SELECT word, count(*) AS df, CAST(sum(counts) AS BIGINT) AS total FROM dtf GROUP BY word),
scores AS (
  SELECT t.name, t.word, CAST(t.counts AS DOUBLE) / s.df AS tfidf FROM dtf t JOIN stats s USING (word)
  UNION ALL SELECT 'global', word, CAST(total AS DOUBLE) / df FROM stats)
SELECT name, word, tfidf FROM scores
