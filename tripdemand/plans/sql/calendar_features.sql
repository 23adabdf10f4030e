-- Calendar parts of every distinct pickup date.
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
SELECT day, CAST(isodow(day) - 1 AS INTEGER) AS dayofweek,
       ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][isodow(day)] AS day_name,
       CAST(month(day) AS INTEGER) AS month, CAST(isodow(day) >= 6 AS INTEGER) AS is_weekend
FROM (SELECT DISTINCT CAST(pickup_ts AS DATE) AS day FROM trips)
