-- Stored rows with counts overwritten by the stream's totals, plus new words.
WITH t AS (SELECT w AS word, count(*) AS total FROM (SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS w FROM text_lines) GROUP BY 1)
SELECT s.word, coalesce(t.total, s.wordcount) AS wordcount FROM wordcount_rows s LEFT JOIN t ON s.word = t.word
UNION ALL
SELECT t.word, t.total FROM t WHERE NOT EXISTS (SELECT 1 FROM wordcount_rows s WHERE s.word = t.word)
