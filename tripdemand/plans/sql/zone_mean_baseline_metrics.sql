-- Test error of predicting each zone's training mean (the overall training mean for new zones).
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
tagged AS (SELECT *, CASE WHEN day < DATE '2024-06-15' THEN 'train' WHEN day < DATE '2024-09-07' THEN 'val' WHEN day <= DATE '2024-11-30' THEN 'test' END AS split FROM daily),
zm AS (SELECT zone_id, AVG(trip_count) AS zm FROM tagged WHERE split = 'train' GROUP BY 1),
scored AS (
    SELECT t.trip_count AS y,
           COALESCE(zm.zm, (SELECT AVG(trip_count) FROM tagged WHERE split = 'train')) - t.trip_count AS e
    FROM tagged t LEFT JOIN zm USING (zone_id) WHERE t.split = 'test'
)
SELECT COUNT(*) AS n_test, AVG(ABS(e)) AS mae, SQRT(AVG(e * e)) AS rmse,
       CASE WHEN VAR_POP(y) > 0 THEN 1 - SUM(e * e) / (VAR_POP(y) * COUNT(*))
            WHEN SUM(e * e) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM scored
HAVING COUNT(*) > 0 AND (SELECT COUNT(*) FROM tagged WHERE split = 'train') > 0
