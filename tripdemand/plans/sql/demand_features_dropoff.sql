-- Calendar, lag-1, lag-7 and 7-row rolling features per zone and day, gaps filled by the zone mean.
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
    SELECT do_zone AS zone_id, CAST(dropoff_ts AS DATE) AS day, COUNT(*) AS trip_count
    FROM trips WHERE dropoff_ts BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-11-30 23:59:59'
    GROUP BY 1, 2
)
SELECT zone_id, day, trip_count,
       CAST(isodow(day) - 1 AS INTEGER) AS dayofweek, CAST(month(day) AS INTEGER) AS month,
       CAST(isodow(day) >= 6 AS INTEGER) AS is_weekend,
       COALESCE(CAST(LAG(trip_count, 1) OVER w AS DOUBLE), m) AS trip_count_lag1,
       COALESCE(CAST(LAG(trip_count, 7) OVER w AS DOUBLE), m) AS trip_count_lag7,
       CASE WHEN ROW_NUMBER() OVER w >= 7 THEN AVG(trip_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) ELSE m END AS rolling_avg
FROM (SELECT *, AVG(trip_count) OVER (PARTITION BY zone_id) AS m FROM daily)
WINDOW w AS (PARTITION BY zone_id ORDER BY day)
