WITH reqs AS (
  SELECT request_id, any_value(kind) AS kind, any_value(file_path) AS file_path,
         any_value(size_bytes) AS size_bytes, any_value("at") AS "at"
  FROM requests GROUP BY request_id),
ups AS (
  SELECT request_id, regexp_extract(replace(file_path, chr(92), '/'), '[^/]*$') AS base_name, size_bytes FROM reqs WHERE kind = 'upload'),
adm AS (
  SELECT request_id, base_name,
         coalesce(base_name LIKE '%.%' AND lower(regexp_extract(base_name, '[^.]*$')) = 'txt', false) AS ext_ok,
         (size_bytes IS NULL OR size_bytes <= 67108864) AS size_ok
  FROM ups),
named AS (
  SELECT request_id, base_name, trim(regexp_replace(regexp_replace(strip_accents(replace(base_name, chr(160), ' ')), '[\t\n\x0b\f\r \x1c-\x1f]+', '_', 'g'), '[^A-Za-z0-9_.\-]', '', 'g'), '._') AS clean_name FROM ups),
names AS (
  SELECT request_id, base_name, clean_name, split_part(clean_name, '.', 1) AS name FROM named),
latest AS (
  SELECT n.name, max(n.request_id) AS request_id FROM names n JOIN adm a USING (request_id)
  WHERE a.ext_ok AND a.size_ok AND n.name <> '' AND n.name <> 'global' GROUP BY n.name),
lines AS (
  SELECT upload_id, line_no, any_value(line) AS line FROM upload_lines GROUP BY upload_id, line_no),
doc_lines AS (
  SELECT a.name, l.line FROM lines l JOIN latest a ON l.upload_id = a.request_id WHERE l.line IS NOT NULL),
new_words AS (SELECT name, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(line, 'İ', 'i̇', 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]{4,}')) AS word FROM doc_lines),
tf AS (
  SELECT name, word, counts FROM term_counts
  WHERE name <> 'global' AND name NOT IN (SELECT name FROM latest)
  UNION ALL SELECT name, word, count(*) AS counts FROM new_words GROUP BY name, word),
stats AS (SELECT word, count(*) AS df, sum(counts) AS counts FROM tf GROUP BY word)
SELECT t.name, t.word, CAST(t.counts AS DOUBLE) / s.df AS tfidf FROM tf t JOIN stats s USING (word)
UNION ALL
SELECT 'global', word, CAST(counts AS DOUBLE) / df FROM stats
