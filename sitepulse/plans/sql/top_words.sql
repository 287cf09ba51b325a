-- The ten most frequent tokens, ties by token.
SELECT CAST(row_number() OVER (ORDER BY total DESC, word) AS INTEGER) AS rank, word, total
FROM (SELECT w AS word, count(*) AS total FROM (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS w FROM text_lines) GROUP BY 1) ORDER BY total DESC, word LIMIT 10
