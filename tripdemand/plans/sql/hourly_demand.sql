-- Pickups per calendar date and hour, with the Monday = 0 weekday.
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
SELECT CAST(pickup_ts AS DATE) AS date, CAST(isodow(pickup_ts) - 1 AS INTEGER) AS day,
       CAST(hour(pickup_ts) AS INTEGER) AS hour, COUNT(*) AS rides
FROM trips
GROUP BY 1, 2, 3
