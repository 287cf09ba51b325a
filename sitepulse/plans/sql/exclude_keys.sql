-- Total-store counters whose key does not contain the text total.
SELECT store, row_key, qualifier, "count" FROM counter_rows
WHERE store = 'total' AND NOT contains(row_key, 'total')
