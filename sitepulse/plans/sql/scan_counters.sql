-- Every count counter of the total store.
SELECT row_key, "count" FROM counter_rows WHERE store = 'total' AND qualifier = 'count'
