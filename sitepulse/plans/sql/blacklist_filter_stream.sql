-- Access lines whose second comma field is not a blocked name.
SELECT line_id, value FROM access_lines
WHERE NOT EXISTS (SELECT 1 FROM blocked_names b WHERE b.name IS NOT NULL AND b.name = CASE WHEN len(string_split(value, ',')) >= 2 THEN string_split(value, ',')[2] END)
