-- One row per key from its last loaded line; missing fields are null.
SELECT row_key, r.city AS city, r.age AS age, r.username AS username FROM (SELECT f[1] AS row_key, arg_max(struct_pack(city := f[2], age := f[3], username := f[4]), line_id) AS r FROM (SELECT line_id, string_split(value, ',') AS f FROM profile_lines) WHERE f[1] <> '' GROUP BY f[1])
