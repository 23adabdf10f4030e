-- Weekday rows by 24 hour columns of mean rides; a missing cell is NULL.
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
hourly AS (
    SELECT CAST(pickup_ts AS DATE) AS date, CAST(isodow(pickup_ts) - 1 AS INTEGER) AS day,
           CAST(hour(pickup_ts) AS INTEGER) AS hour, COUNT(*) AS rides
    FROM trips GROUP BY 1, 2, 3
),
profile AS (SELECT day, hour, AVG(rides) AS demand FROM hourly GROUP BY 1, 2)
SELECT ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][day + 1] AS day_name,
       MAX(CASE WHEN hour = 0 THEN demand END) AS "0",
       MAX(CASE WHEN hour = 1 THEN demand END) AS "1",
       MAX(CASE WHEN hour = 2 THEN demand END) AS "2",
       MAX(CASE WHEN hour = 3 THEN demand END) AS "3",
       MAX(CASE WHEN hour = 4 THEN demand END) AS "4",
       MAX(CASE WHEN hour = 5 THEN demand END) AS "5",
       MAX(CASE WHEN hour = 6 THEN demand END) AS "6",
       MAX(CASE WHEN hour = 7 THEN demand END) AS "7",
       MAX(CASE WHEN hour = 8 THEN demand END) AS "8",
       MAX(CASE WHEN hour = 9 THEN demand END) AS "9",
       MAX(CASE WHEN hour = 10 THEN demand END) AS "10",
       MAX(CASE WHEN hour = 11 THEN demand END) AS "11",
       MAX(CASE WHEN hour = 12 THEN demand END) AS "12",
       MAX(CASE WHEN hour = 13 THEN demand END) AS "13",
       MAX(CASE WHEN hour = 14 THEN demand END) AS "14",
       MAX(CASE WHEN hour = 15 THEN demand END) AS "15",
       MAX(CASE WHEN hour = 16 THEN demand END) AS "16",
       MAX(CASE WHEN hour = 17 THEN demand END) AS "17",
       MAX(CASE WHEN hour = 18 THEN demand END) AS "18",
       MAX(CASE WHEN hour = 19 THEN demand END) AS "19",
       MAX(CASE WHEN hour = 20 THEN demand END) AS "20",
       MAX(CASE WHEN hour = 21 THEN demand END) AS "21",
       MAX(CASE WHEN hour = 22 THEN demand END) AS "22",
       MAX(CASE WHEN hour = 23 THEN demand END) AS "23"
FROM profile
GROUP BY day
