-- User names of four-field profile lines gathered per city, sorted.
SELECT f[2] AS city, list_sort(list(f[4])) AS names
FROM (SELECT string_split(value, ',') AS f FROM profile_lines) WHERE len(f) >= 4 GROUP BY f[2]
