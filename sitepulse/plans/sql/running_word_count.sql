-- Occurrences of each token over all lines.
SELECT w AS word, count(*) AS total FROM (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS w FROM text_lines) GROUP BY 1
