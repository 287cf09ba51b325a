-- Info cells of the current cell table pivoted into profile records.
SELECT row_key,
       max(CASE WHEN qualifier = 'city' THEN value END) AS city,
       max(CASE WHEN qualifier = 'age' THEN value END) AS age,
       max(CASE WHEN qualifier = 'username' THEN value END) AS username,
       max(CASE WHEN qualifier = 'note' THEN value END) AS note
FROM (SELECT row_key, family, qualifier, arg_max_null(value, seq) AS value, max(seq) AS seq, arg_max(op, seq) AS last_op FROM cell_mutations GROUP BY row_key, family, qualifier) WHERE last_op = 'put' AND family = 'info' GROUP BY row_key
