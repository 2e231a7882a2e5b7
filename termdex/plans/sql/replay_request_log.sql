WITH tc AS (SELECT name, word, counts FROM term_counts WHERE name <> 'global'),
reqs AS (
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
lines AS (
  SELECT upload_id, line_no, any_value(line) AS line FROM upload_lines GROUP BY upload_id, line_no),
elig AS (
  SELECT n.request_id, n.name FROM names n JOIN adm a USING (request_id)
  WHERE a.ext_ok AND a.size_ok AND n.name <> '' AND n.name <> 'global'),
dels AS (
  SELECT name, max(request_id) AS last_delete FROM (
    SELECT request_id, split_part(trim(regexp_replace(regexp_replace(strip_accents(replace(regexp_extract(replace(file_path, chr(92), '/'), '[^/]*$'), chr(160), ' ')), '[\t\n\x0b\f\r \x1c-\x1f]+', '_', 'g'), '[^A-Za-z0-9_.\-]', '', 'g'), '._'), '.', 1) AS name FROM reqs
    WHERE kind = 'delete' AND file_path IS NOT NULL) GROUP BY name),
after AS (
  SELECT e.name, min(e.request_id) AS holder FROM elig e LEFT JOIN dels d USING (name)
  WHERE d.last_delete IS NULL OR e.request_id > d.last_delete GROUP BY e.name),
stored AS (SELECT DISTINCT name FROM tc),
taken AS (
  SELECT name, holder FROM after
  WHERE name NOT IN (SELECT name FROM stored) OR name IN (SELECT name FROM dels)),
kept AS (
  SELECT name FROM stored
  WHERE name NOT IN (SELECT name FROM dels) AND name NOT IN (SELECT name FROM taken)),
held_words AS (
  SELECT t.name, unnest(regexp_extract_all(lower(regexp_replace(regexp_replace(l.line, 'İ', 'i̇', 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]{4,}')) AS word
  FROM lines l JOIN taken t ON l.upload_id = t.holder WHERE l.line IS NOT NULL)
SELECT name, word, counts FROM tc WHERE name IN (SELECT name FROM kept)
UNION ALL
SELECT name, word, count(*) AS counts FROM held_words GROUP BY name, word
