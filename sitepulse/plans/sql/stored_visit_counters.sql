-- The visit store pivoted to one record per day.
SELECT row_key,
       max(CASE WHEN qualifier = 'count' THEN "count" END) AS visits,
       max(CASE WHEN qualifier = 'distinct' THEN "count" END) AS visitors
FROM counter_rows WHERE store = 'visit' GROUP BY row_key
