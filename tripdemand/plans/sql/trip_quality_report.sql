-- Per-file row counts, extra exact copies and rows breaking each data rule.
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
zones AS (
    SELECT json_extract_string(feature, '$.properties.location_id') AS zone_id,
           json_extract(feature, '$.geometry') AS g
    FROM taxi_zones
),
mapped AS (SELECT DISTINCT zone_id FROM zones WHERE zone_id IS NOT NULL AND g IS NOT NULL AND json_type(g) <> 'NULL')
SELECT source_file, COUNT(*) AS rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM raw r2 WHERE r2.source_file = raw.source_file)) AS extra_copies,
       COUNT(*) FILTER (WHERE strftime(pickup_ts, '%Y-%m') IS DISTINCT FROM regexp_extract(source_file, '(\d{4}-\d{2})', 1)) AS outside_month,
       COUNT(*) FILTER (WHERE dropoff_ts < pickup_ts) AS dropoff_before_pickup,
       COUNT(*) FILTER (WHERE trip_distance <= 0) AS zero_distance,
       COUNT(*) FILTER (WHERE total_amount < 0) AS negative_total,
       COUNT(*) FILTER (WHERE pu_zone NOT IN (SELECT zone_id FROM mapped) OR do_zone NOT IN (SELECT zone_id FROM mapped)) AS unmapped_zone,
       COUNT(*) FILTER (WHERE passenger_count IS NULL) AS missing_passengers
FROM raw
GROUP BY source_file
