-- Trip ends per zone, weekday (Monday = 0) and hour, and drop-offs less pickups.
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
ends AS (
    SELECT pu_zone AS zone_id, pickup_ts AS ts, 1 AS pickup FROM trips
    UNION ALL
    SELECT do_zone, dropoff_ts, 0 FROM trips
)
SELECT zone_id, CAST(isodow(ts) - 1 AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(SUM(pickup) AS BIGINT) AS pickups, CAST(SUM(1 - pickup) AS BIGINT) AS dropoffs,
       CAST(SUM(1 - 2 * pickup) AS BIGINT) AS net
FROM ends
GROUP BY 1, 2, 3
