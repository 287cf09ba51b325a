-- Stored word rows plus one appended row per batch and token.
SELECT word, wordcount FROM wordcount_rows
UNION ALL
SELECT w, count(*) FROM (SELECT arrived_at, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS w FROM text_lines)
GROUP BY to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5), w
