-- 2025 forecast of 'the mean of the last seven values', each prediction appended to the history;
-- the zone mean while the history is shorter than seven.  One recursion step per day.
WITH RECURSIVE trips AS (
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
rec AS (
    SELECT zone_id, 0 AS k, n, m, tail AS hist, CAST(NULL AS DOUBLE) AS prediction FROM g
    UNION ALL
    SELECT zone_id, k + 1, n + 1, m,
           list_slice(list_append(hist, CASE WHEN n >= 7 THEN list_avg(hist) ELSE m END),
                      GREATEST(len(hist) + 1 - 6, 1), len(hist) + 1),
           CASE WHEN n >= 7 THEN list_avg(hist) ELSE m END
    FROM rec
    WHERE k < date_diff('day', DATE '2025-01-01', DATE '2025-12-31') + 1
)
SELECT zone_id, CAST(DATE '2025-01-01' + (k - 1) AS DATE) AS day, prediction FROM rec WHERE k >= 1
