-- Top ten stored articles (total names hidden) and top ten stored search terms.
WITH boards AS (
  SELECT 'articles' AS board, row_key AS key, "count" FROM counter_rows
  WHERE store = 'total' AND qualifier = 'count' AND NOT contains(row_key, 'total')
  UNION ALL
  SELECT 'searches', row_key, "count" FROM counter_rows WHERE store = 'select' AND qualifier = 'count'
), ranked AS (
  SELECT board, key, "count",
         row_number() OVER (PARTITION BY board ORDER BY "count" DESC, key) AS rank FROM boards
)
SELECT board, CAST(rank AS INTEGER) AS rank, key, "count", key || ',' || CAST("count" AS VARCHAR) AS line
FROM ranked WHERE rank <= 10
