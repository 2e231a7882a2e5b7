WITH reqs AS (
  SELECT request_id, any_value(kind) AS kind, any_value(file_path) AS file_path,
         any_value(size_bytes) AS size_bytes, any_value("at") AS "at"
  FROM requests GROUP BY request_id),
p AS (SELECT request_id, kind, "at", max("at") OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM reqs)
SELECT request_id, kind, CAST("at" AS TIMESTAMP) AS "at", epoch_us(prior) - epoch_us("at") AS lag_us
FROM p WHERE "at" < prior
