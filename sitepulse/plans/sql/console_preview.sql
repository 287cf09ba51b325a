-- Tokens of every text line with their 0-based position.
SELECT line_id, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS token
FROM (SELECT line_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS toks FROM text_lines) t,
     LATERAL (SELECT unnest(generate_series(1, len(toks))) AS i)
