-- Each cell's last put (highest seq).
SELECT row_key, family, qualifier, arg_max_null(value, seq) AS value, max(seq) AS seq
FROM cell_mutations WHERE op = 'put' GROUP BY row_key, family, qualifier
