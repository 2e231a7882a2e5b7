WITH dwords AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(text, 'İ', 'i̇', 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]{4,}')) AS word FROM documents),
counted AS (SELECT doc_id, word, count(*) AS counts FROM dwords GROUP BY doc_id, word),
frequencies AS (SELECT word, count(*) AS df FROM counted GROUP BY word),
asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(text, 'İ', 'i̇', 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]{4,}')) AS word FROM benchmark),
found AS (
  SELECT item_id, doc_id, sum(CAST(counts AS DOUBLE) / df) AS score, count(*) AS matched
  FROM asked JOIN counted USING (word) JOIN frequencies USING (word) GROUP BY item_id, doc_id)
SELECT item_id, doc_id, score, matched,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, doc_id) AS INTEGER) AS rank
FROM found QUALIFY rank <= 10
