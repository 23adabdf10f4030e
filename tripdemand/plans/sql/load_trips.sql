-- Every trip row of both sources under one wide schema, zero-filled, with allow-listed zone polygons.
WITH trips AS (
    SELECT coalesce(CAST(VendorID AS BIGINT), 0) AS vendor_id,
           tpep_pickup_datetime AS pickup_ts,
           tpep_dropoff_datetime AS dropoff_ts,
           coalesce(CASE WHEN isnan(CAST(passenger_count AS DOUBLE)) THEN NULL ELSE CAST(passenger_count AS DOUBLE) END, 0.0) AS passenger_count,
           coalesce(CASE WHEN isnan(CAST(trip_distance AS DOUBLE)) THEN NULL ELSE CAST(trip_distance AS DOUBLE) END, 0.0) AS trip_distance,
           coalesce(CASE WHEN isnan(CAST(RatecodeID AS DOUBLE)) THEN NULL ELSE CAST(RatecodeID AS DOUBLE) END, 0.0) AS ratecode_id,
           store_and_fwd_flag AS store_and_fwd_flag,
           coalesce(CAST(CAST(PULocationID AS BIGINT) AS VARCHAR), '0') AS pu_zone,
           coalesce(CAST(CAST(DOLocationID AS BIGINT) AS VARCHAR), '0') AS do_zone,
           coalesce(CAST(payment_type AS BIGINT), 0) AS payment_type,
           coalesce(CASE WHEN isnan(CAST(fare_amount AS DOUBLE)) THEN NULL ELSE CAST(fare_amount AS DOUBLE) END, 0.0) AS fare_amount,
           coalesce(CASE WHEN isnan(CAST(extra AS DOUBLE)) THEN NULL ELSE CAST(extra AS DOUBLE) END, 0.0) AS extra,
           coalesce(CASE WHEN isnan(CAST(mta_tax AS DOUBLE)) THEN NULL ELSE CAST(mta_tax AS DOUBLE) END, 0.0) AS mta_tax,
           coalesce(CASE WHEN isnan(CAST(tip_amount AS DOUBLE)) THEN NULL ELSE CAST(tip_amount AS DOUBLE) END, 0.0) AS tip_amount,
           coalesce(CASE WHEN isnan(CAST(tolls_amount AS DOUBLE)) THEN NULL ELSE CAST(tolls_amount AS DOUBLE) END, 0.0) AS tolls_amount,
           coalesce(CASE WHEN isnan(CAST(improvement_surcharge AS DOUBLE)) THEN NULL ELSE CAST(improvement_surcharge AS DOUBLE) END, 0.0) AS improvement_surcharge,
           coalesce(CASE WHEN isnan(CAST(total_amount AS DOUBLE)) THEN NULL ELSE CAST(total_amount AS DOUBLE) END, 0.0) AS total_amount,
           coalesce(CASE WHEN isnan(CAST(congestion_surcharge AS DOUBLE)) THEN NULL ELSE CAST(congestion_surcharge AS DOUBLE) END, 0.0) AS congestion_surcharge,
           coalesce(CASE WHEN isnan(CAST(Airport_fee AS DOUBLE)) THEN NULL ELSE CAST(Airport_fee AS DOUBLE) END, 0.0) AS airport_fee,
           0.0 AS ehail_fee,
           source_file AS source_file
    FROM yellow_trips
    UNION ALL
    SELECT coalesce(CAST(VendorID AS BIGINT), 0),
           tpep_pickup_datetime,
           tpep_dropoff_datetime,
           coalesce(CASE WHEN isnan(CAST(passenger_count AS DOUBLE)) THEN NULL ELSE CAST(passenger_count AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN isnan(CAST(trip_distance AS DOUBLE)) THEN NULL ELSE CAST(trip_distance AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN isnan(CAST(RatecodeID AS DOUBLE)) THEN NULL ELSE CAST(RatecodeID AS DOUBLE) END, 0.0),
           store_and_fwd_flag,
           coalesce(CAST(CAST(PULocationID AS BIGINT) AS VARCHAR), '0'),
           coalesce(CAST(CAST(DOLocationID AS BIGINT) AS VARCHAR), '0'),
           coalesce(CAST(payment_type AS BIGINT), 0),
           coalesce(CASE WHEN isnan(CAST(fare_amount AS DOUBLE)) THEN NULL ELSE CAST(fare_amount AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN isnan(CAST(extra AS DOUBLE)) THEN NULL ELSE CAST(extra AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN isnan(CAST(mta_tax AS DOUBLE)) THEN NULL ELSE CAST(mta_tax AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN isnan(CAST(tip_amount AS DOUBLE)) THEN NULL ELSE CAST(tip_amount AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN isnan(CAST(tolls_amount AS DOUBLE)) THEN NULL ELSE CAST(tolls_amount AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN isnan(CAST(improvement_surcharge AS DOUBLE)) THEN NULL ELSE CAST(improvement_surcharge AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN isnan(CAST(total_amount AS DOUBLE)) THEN NULL ELSE CAST(total_amount AS DOUBLE) END, 0.0),
           0.0,
           coalesce(CASE WHEN isnan(CAST(airport_fee AS DOUBLE)) THEN NULL ELSE CAST(airport_fee AS DOUBLE) END, 0.0),
           coalesce(CASE WHEN isnan(CAST(ehail_fee AS DOUBLE)) THEN NULL ELSE CAST(ehail_fee AS DOUBLE) END, 0.0),
           source_file
    FROM yellow_trips_legacy
),
zones AS (
    SELECT feature_no,
           json_extract_string(feature, '$.properties.location_id') AS zone_id,
           CASE json_extract_string(feature, '$.geometry.type')
               WHEN 'Polygon' THEN [CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][][])
           END AS geometry
    FROM taxi_zones
),
polygons AS (
    SELECT zone_id, arg_max_null(geometry, feature_no) AS geometry
    FROM zones
    WHERE zone_id IN (SELECT zone_id FROM target_zones)
    GROUP BY zone_id
)
SELECT t.*, p.geometry AS pu_geometry, d.geometry AS do_geometry
FROM trips t
LEFT JOIN polygons p ON p.zone_id = t.pu_zone
LEFT JOIN polygons d ON d.zone_id = t.do_zone
