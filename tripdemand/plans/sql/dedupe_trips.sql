-- Distinct trip records (all columns equal, NULL equal to NULL) with their copy counts.
WITH raw AS (
    SELECT CAST(VendorID AS BIGINT) AS vendor_id, tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
           CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(RatecodeID AS DOUBLE) AS ratecode_id,
           store_and_fwd_flag, CAST(CAST(PULocationID AS BIGINT) AS VARCHAR) AS pu_zone,
           CAST(CAST(DOLocationID AS BIGINT) AS VARCHAR) AS do_zone, payment_type, fare_amount, extra, mta_tax,
           tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           Airport_fee AS airport_fee, CAST(NULL AS DOUBLE) AS ehail_fee, source_file
    FROM yellow_trips
    UNION ALL
    SELECT CAST(VendorID AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime, CAST(passenger_count AS DOUBLE),
           trip_distance, CAST(RatecodeID AS DOUBLE), store_and_fwd_flag, CAST(CAST(PULocationID AS BIGINT) AS VARCHAR),
           CAST(CAST(DOLocationID AS BIGINT) AS VARCHAR), payment_type, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge, total_amount, CAST(NULL AS DOUBLE), airport_fee, ehail_fee, source_file
    FROM yellow_trips_legacy
),
d AS (SELECT *, COUNT(*) AS copies FROM raw GROUP BY ALL)
SELECT vendor_id, pickup_ts, dropoff_ts, pu_zone, do_zone, passenger_count, trip_distance, total_amount,
       source_file, copies
FROM d
