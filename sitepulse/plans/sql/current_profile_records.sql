-- Spec-loaded cells, then the mutation log on top; info cells as records.
WITH writes AS (
  SELECT row_key, family, qualifier, value, 'put' AS op, 0 AS phase, line_id AS pos FROM (SELECT line_id, f[1] AS row_key, 'info' AS family, q.qualifier, f[q.i] AS value FROM (SELECT line_id, string_split(value, ',') AS f FROM profile_lines) CROSS JOIN (VALUES (2, 'city'), (3, 'age'), (4, 'username')) AS q(i, qualifier) WHERE f[1] <> '' AND len(f) >= q.i)
  UNION ALL
  SELECT row_key, family, qualifier, value, op, 1, seq FROM cell_mutations
), last AS (
  SELECT row_key, family, qualifier, arg_max_null(value, (phase, pos)) AS value, arg_max(op, (phase, pos)) AS op
  FROM writes GROUP BY row_key, family, qualifier
)
SELECT row_key,
       max(CASE WHEN qualifier = 'city' THEN value END) AS city,
       max(CASE WHEN qualifier = 'age' THEN value END) AS age,
       max(CASE WHEN qualifier = 'username' THEN value END) AS username,
       max(CASE WHEN qualifier = 'note' THEN value END) AS note
FROM last WHERE op = 'put' AND family = 'info' GROUP BY row_key
