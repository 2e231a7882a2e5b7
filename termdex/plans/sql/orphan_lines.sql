WITH lines AS (
  SELECT upload_id, line_no, any_value(line) AS line FROM upload_lines GROUP BY upload_id, line_no)
SELECT upload_id, count(*) AS lines, count(*) FILTER (WHERE line IS NULL) AS null_lines FROM lines
WHERE upload_id NOT IN (SELECT request_id FROM requests WHERE kind = 'upload') GROUP BY upload_id
