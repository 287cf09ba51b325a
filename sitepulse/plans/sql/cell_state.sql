-- Cells whose last mutation (highest seq) is a put.
SELECT row_key, family, qualifier, value, seq FROM (SELECT row_key, family, qualifier, arg_max_null(value, seq) AS value, max(seq) AS seq, arg_max(op, seq) AS last_op FROM cell_mutations GROUP BY row_key, family, qualifier) WHERE last_op = 'put'
