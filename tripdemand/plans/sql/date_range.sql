-- First and last in-period timestamp per side.
WITH trips AS (
    SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
           CAST(CAST(PULocationID AS BIGINT) AS VARCHAR) AS pu_zone,
           CAST(CAST(DOLocationID AS BIGINT) AS VARCHAR) AS do_zone
    FROM yellow_trips
    UNION ALL
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(CAST(PULocationID AS BIGINT) AS VARCHAR), CAST(CAST(DOLocationID AS BIGINT) AS VARCHAR)
    FROM yellow_trips_legacy
)
SELECT 'pickup' AS side, MIN(pickup_ts) AS first_ts, MAX(pickup_ts) AS last_ts FROM trips WHERE pickup_ts BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-11-30 23:59:59'
UNION ALL
SELECT 'dropoff', MIN(dropoff_ts), MAX(dropoff_ts) FROM trips
WHERE dropoff_ts BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-11-30 23:59:59'
