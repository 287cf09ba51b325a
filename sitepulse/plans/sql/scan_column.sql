-- The info:city value of every row that has an info cell.
SELECT row_key, max(CASE WHEN qualifier = 'city' THEN value END) AS value
FROM (SELECT row_key, family, qualifier, arg_max_null(value, seq) AS value, max(seq) AS seq, arg_max(op, seq) AS last_op FROM cell_mutations GROUP BY row_key, family, qualifier) WHERE last_op = 'put' AND family = 'info' GROUP BY row_key
