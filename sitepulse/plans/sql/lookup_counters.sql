-- Stored registrations for every day from 2026-02-15 to 2026-03-31, 0 when absent.
SELECT strftime(d, '%Y-%m-%d') AS row_key, CAST(coalesce(c."count", 0) AS BIGINT) AS "count"
FROM range(DATE '2026-02-15', DATE '2026-04-01', INTERVAL 1 DAY) AS r(d)
LEFT JOIN counter_rows c
  ON c.store = 'register' AND c.qualifier = 'count' AND c.row_key = strftime(d, '%Y-%m-%d')
