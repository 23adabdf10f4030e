-- Dense feature vectors and labels of the pickup model, tagged by chronological split.
-- Vector order: dayofweek, is_weekend, one loc_<zone> slot per vocabulary zone, month, rolling_avg, lag1, lag7.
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
feats AS (
    SELECT zone_id, day, trip_count,
           CAST(isodow(day) - 1 AS INTEGER) AS dayofweek, CAST(month(day) AS INTEGER) AS month,
           CAST(isodow(day) >= 6 AS INTEGER) AS is_weekend,
           COALESCE(CAST(LAG(trip_count, 1) OVER w AS DOUBLE), m) AS trip_count_lag1,
           COALESCE(CAST(LAG(trip_count, 7) OVER w AS DOUBLE), m) AS trip_count_lag7,
           CASE WHEN ROW_NUMBER() OVER w >= 7 THEN AVG(trip_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) ELSE m END AS rolling_avg
    FROM (SELECT *, AVG(trip_count) OVER (PARTITION BY zone_id) AS m FROM daily)
    WINDOW w AS (PARTITION BY zone_id ORDER BY day)
),
vocab AS (
    SELECT zone_id, CAST(ROW_NUMBER() OVER (ORDER BY 'loc_' || zone_id) - 1 AS INTEGER) AS slot
    FROM (SELECT DISTINCT zone_id FROM daily)
),
sized AS (SELECT count(*) AS v FROM vocab)
SELECT f.zone_id, f.day,
       CASE WHEN f.day < DATE '2024-06-15' THEN 'train' WHEN f.day < DATE '2024-09-07' THEN 'val'
            WHEN f.day <= DATE '2024-11-30' THEN 'test' END AS split,
       CAST(f.trip_count AS DOUBLE) AS label,
       list_concat(
           [CAST(f.dayofweek AS DOUBLE), CAST(f.is_weekend AS DOUBLE)],
           list_transform(range(0, (SELECT v FROM sized)), lambda i: CASE WHEN i = vocab.slot THEN 1.0 ELSE 0.0 END),
           [CAST(f.month AS DOUBLE), coalesce(f.rolling_avg, 0.0), coalesce(f.trip_count_lag1, 0.0), coalesce(f.trip_count_lag7, 0.0)]
       ) AS features
FROM feats f JOIN vocab USING (zone_id)
