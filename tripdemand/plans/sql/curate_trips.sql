-- Trips without exact copies that break no load rule, zero-filled after the copies were found.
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
mapped AS (SELECT DISTINCT zone_id FROM zones WHERE zone_id IS NOT NULL AND g IS NOT NULL AND json_type(g) <> 'NULL'),
filled AS (
    SELECT coalesce(vendor_id, 0) AS vendor_id, pickup_ts, dropoff_ts,
           coalesce(nullif(passenger_count, CAST('nan' AS DOUBLE)), 0) AS passenger_count,
           coalesce(nullif(trip_distance, CAST('nan' AS DOUBLE)), 0) AS trip_distance,
           coalesce(nullif(ratecode_id, CAST('nan' AS DOUBLE)), 0) AS ratecode_id,
           store_and_fwd_flag, coalesce(pu_zone, '0') AS pu_zone, coalesce(do_zone, '0') AS do_zone,
           coalesce(payment_type, 0) AS payment_type,
           coalesce(nullif(fare_amount, CAST('nan' AS DOUBLE)), 0) AS fare_amount,
           coalesce(nullif(extra, CAST('nan' AS DOUBLE)), 0) AS extra,
           coalesce(nullif(mta_tax, CAST('nan' AS DOUBLE)), 0) AS mta_tax,
           coalesce(nullif(tip_amount, CAST('nan' AS DOUBLE)), 0) AS tip_amount,
           coalesce(nullif(tolls_amount, CAST('nan' AS DOUBLE)), 0) AS tolls_amount,
           coalesce(nullif(improvement_surcharge, CAST('nan' AS DOUBLE)), 0) AS improvement_surcharge,
           coalesce(nullif(total_amount, CAST('nan' AS DOUBLE)), 0) AS total_amount,
           coalesce(nullif(congestion_surcharge, CAST('nan' AS DOUBLE)), 0) AS congestion_surcharge,
           coalesce(nullif(airport_fee, CAST('nan' AS DOUBLE)), 0) AS airport_fee,
           coalesce(nullif(ehail_fee, CAST('nan' AS DOUBLE)), 0) AS ehail_fee,
           source_file
    FROM (SELECT DISTINCT * FROM raw)
)
SELECT * FROM filled
WHERE pickup_ts BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-11-30 23:59:59'
  AND (dropoff_ts >= pickup_ts) IS NOT FALSE
  AND pu_zone IN (SELECT zone_id FROM mapped) AND do_zone IN (SELECT zone_id FROM mapped)
  AND total_amount >= 0
