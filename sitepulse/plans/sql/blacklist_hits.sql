-- Lines removed per distinct blocked name.
SELECT b.name, CAST(count(a.line_id) AS BIGINT) AS removed_lines
FROM (SELECT DISTINCT name FROM blocked_names WHERE name IS NOT NULL) b
LEFT JOIN access_lines a ON b.name = (CASE WHEN len(string_split(a.value, ',')) >= 2 THEN string_split(a.value, ',')[2] END)
GROUP BY b.name
