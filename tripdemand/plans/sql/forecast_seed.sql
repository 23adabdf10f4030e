-- Tail of each target zone's daily pickup history.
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
    SELECT zone_id, COUNT(*) AS n_history, AVG(trip_count) AS hist_mean,
           list(trip_count ORDER BY day) FILTER (WHERE rn <= 7) AS last7
    FROM ranked GROUP BY zone_id
)
SELECT zone_id, n_history, last7, hist_mean,
       CAST(last7[-1] AS DOUBLE) AS lag1,
       CASE WHEN n_history >= 7 THEN CAST(last7[1] AS DOUBLE) ELSE hist_mean END AS lag7,
       CASE WHEN n_history >= 7 THEN list_sum(last7) / 7.0 ELSE hist_mean END AS rolling_avg
FROM g
