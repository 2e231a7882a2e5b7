WITH dwords AS (
  SELECT CAST(doc_id AS VARCHAR) AS name, doc_id AS seq,
         unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(text, 'İ', 'i̇', 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]{4,}')) AS word FROM documents),
dtf AS (SELECT name, any_value(seq) AS seq, word, count(*) AS counts FROM dwords GROUP BY name, word),
arr AS (SELECT name, word, counts, row_number() OVER (PARTITION BY word ORDER BY seq) AS k FROM dtf)
SELECT name, word, CAST(counts AS DOUBLE) / k AS tfidf FROM arr
