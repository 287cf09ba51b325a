-- Last puts of cells that have no delete in the log.
SELECT u.* FROM (
  SELECT row_key, family, qualifier, arg_max_null(value, seq) AS value, max(seq) AS seq
  FROM cell_mutations WHERE op = 'put' GROUP BY row_key, family, qualifier) u
WHERE NOT EXISTS (SELECT 1 FROM cell_mutations d WHERE d.op = 'delete' AND d.row_key = u.row_key
                  AND d.family = u.family AND d.qualifier = u.qualifier)
