-- Running total of each token after every 5-second batch in which it occurs.
SELECT batch_start, word,
       CAST(sum(total) OVER (PARTITION BY word ORDER BY batch_start ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_total
FROM (SELECT to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5) AS batch_start, w AS word, count(*) AS total
      FROM (SELECT arrived_at, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS w FROM text_lines) GROUP BY 1, 2)
