-- Non-null columns of the bulk-loaded profiles as info cells.
WITH p AS (SELECT row_key, r.city AS city, r.age AS age, r.username AS username FROM (SELECT f[1] AS row_key, arg_max(struct_pack(city := f[2], age := f[3], username := f[4]), line_id) AS r FROM (SELECT line_id, string_split(value, ',') AS f FROM profile_lines) WHERE f[1] <> '' GROUP BY f[1]))
SELECT row_key, 'info' AS family, 'city' AS qualifier, city AS value FROM p WHERE city IS NOT NULL
UNION ALL SELECT row_key, 'info', 'age', age FROM p WHERE age IS NOT NULL
UNION ALL SELECT row_key, 'info', 'username', username FROM p WHERE username IS NOT NULL
