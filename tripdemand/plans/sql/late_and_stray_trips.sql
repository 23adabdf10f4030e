-- Rows whose pickup month differs from their file's month.
WITH raw AS (
    SELECT source_file, tpep_pickup_datetime AS pickup_ts FROM yellow_trips
    UNION ALL SELECT source_file, tpep_pickup_datetime FROM yellow_trips_legacy
)
SELECT source_file, strftime(pickup_ts, '%Y-%m') AS pickup_month, COUNT(*) AS rows
FROM raw
WHERE strftime(pickup_ts, '%Y-%m') IS DISTINCT FROM regexp_extract(source_file, '(\d{4}-\d{2})', 1)
GROUP BY 1, 2
