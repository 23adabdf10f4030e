-- Every target zone crossed with every day of 2025 and its calendar parts.
WITH trips AS (
    SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
           CAST(CAST(PULocationID AS BIGINT) AS VARCHAR) AS pu_zone,
           CAST(CAST(DOLocationID AS BIGINT) AS VARCHAR) AS do_zone
    FROM yellow_trips
    UNION ALL
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(CAST(PULocationID AS BIGINT) AS VARCHAR), CAST(CAST(DOLocationID AS BIGINT) AS VARCHAR)
    FROM yellow_trips_legacy
),
daily AS (
    SELECT pu_zone AS zone_id, CAST(pickup_ts AS DATE) AS day, COUNT(*) AS trip_count
    FROM trips WHERE pickup_ts BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-11-30 23:59:59'
    GROUP BY 1, 2
),
targets AS (SELECT DISTINCT zone_id FROM target_zones WHERE zone_id IN (SELECT zone_id FROM daily))
SELECT zone_id, CAST(d AS DATE) AS day, CAST(isodow(d) - 1 AS INTEGER) AS dayofweek,
       CAST(month(d) AS INTEGER) AS month, CAST(isodow(d) >= 6 AS INTEGER) AS is_weekend
FROM targets, generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d)
