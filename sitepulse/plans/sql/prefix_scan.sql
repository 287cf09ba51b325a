-- Article-view counters of 2026-03-05 (keys starting with that day).
SELECT row_key, "count" FROM counter_rows
WHERE store = 'active' AND qualifier = 'count' AND starts_with(row_key, '2026-03-05')
