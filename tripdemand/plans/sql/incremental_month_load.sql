-- Rows per delivered file in the loaded table: every input row exactly once.
SELECT source_file, COUNT(*) AS rows
FROM (SELECT source_file FROM yellow_trips UNION ALL SELECT source_file FROM yellow_trips_legacy)
GROUP BY 1
