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
  SELECT request_id, base_name, clean_name, split_part(clean_name, '.', 1) AS name FROM named)
SELECT request_id, base_name, ext_ok AND size_ok AS admitted,
       CASE WHEN ext_ok AND size_ok THEN NULL WHEN NOT ext_ok THEN 'extension' ELSE 'size' END AS reason
FROM adm
