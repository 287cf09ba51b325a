-- Cells written by each profile line under the default spec; the last line wins.
SELECT row_key, family, qualifier, arg_max(value, line_id) AS value
FROM (SELECT line_id, f[1] AS row_key, 'info' AS family, q.qualifier, f[q.i] AS value FROM (SELECT line_id, string_split(value, ',') AS f FROM profile_lines) CROSS JOIN (VALUES (2, 'city'), (3, 'age'), (4, 'username')) AS q(i, qualifier) WHERE f[1] <> '' AND len(f) >= q.i) GROUP BY row_key, family, qualifier
