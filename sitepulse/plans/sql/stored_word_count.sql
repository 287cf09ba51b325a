-- Stored word rows whose word occurs as a token.
SELECT word, wordcount FROM wordcount_rows s
WHERE EXISTS (SELECT 1 FROM (SELECT w AS word, count(*) AS total FROM (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS w FROM text_lines) GROUP BY 1) t WHERE t.word = s.word)
