WITH lines AS (
  SELECT upload_id, line_no, any_value(line) AS line FROM upload_lines GROUP BY upload_id, line_no),
cut AS (
  SELECT upload_id, line_no,
         list_filter(regexp_split_to_array(lower(regexp_replace(regexp_replace(line, 'İ', 'i̇', 'g'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '[^\p{L}\p{N}_]+'), lambda p: p <> '') AS ps
  FROM lines WHERE line IS NOT NULL),
pieces AS (
  SELECT upload_id, line_no, CAST(generate_subscripts(ps, 1) AS BIGINT) AS piece_no, unnest(ps) AS piece FROM cut)
SELECT upload_id, line_no, piece_no, piece AS word FROM pieces WHERE length(piece) >= 4
