-- 2025 forecast of 'the value seven steps back': with the zone mean padding a short history,
-- the last seven history values repeat with period seven.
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
targets AS (SELECT DISTINCT zone_id FROM target_zones WHERE zone_id IN (SELECT zone_id FROM daily)),
ranked AS (
    SELECT d.*, ROW_NUMBER() OVER (PARTITION BY zone_id ORDER BY day DESC) AS rn
    FROM daily d WHERE zone_id IN (SELECT zone_id FROM targets)
),
g AS (
    SELECT zone_id, COUNT(*) AS n, AVG(trip_count) AS m,
           list(CAST(trip_count AS DOUBLE) ORDER BY day) FILTER (WHERE rn <= 7) AS tail
    FROM ranked GROUP BY zone_id
),
base AS (SELECT zone_id, list_concat(list_resize([]::DOUBLE[], GREATEST(0, 7 - n), m), tail) AS b FROM g)
SELECT zone_id, CAST(d AS DATE) AS day,
       b[1 + CAST(date_diff('day', DATE '2025-01-01', CAST(d AS DATE)) AS BIGINT) % 7] AS prediction
FROM base, generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) g(d)
