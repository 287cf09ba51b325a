-- As collect_values, keeping only names that contain the letter o.
SELECT f[2] AS city, list_sort(coalesce(list(f[4]) FILTER (WHERE contains(f[4], 'o')), []::VARCHAR[])) AS names
FROM (SELECT string_split(value, ',') AS f FROM profile_lines) WHERE len(f) >= 4 GROUP BY f[2]
