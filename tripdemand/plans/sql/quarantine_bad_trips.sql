-- Loaded trips that break at least one load rule, with every rule they break in rule order.
WITH trips AS (
    SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
           CAST(CAST(PULocationID AS BIGINT) AS VARCHAR) AS pu_zone,
           CAST(CAST(DOLocationID AS BIGINT) AS VARCHAR) AS do_zone,
           CAST(total_amount AS DOUBLE) AS total_amount, source_file
    FROM yellow_trips
    UNION ALL
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(CAST(PULocationID AS BIGINT) AS VARCHAR), CAST(CAST(DOLocationID AS BIGINT) AS VARCHAR),
           CAST(total_amount AS DOUBLE), source_file
    FROM yellow_trips_legacy
),
zones AS (
    SELECT json_extract_string(feature, '$.properties.location_id') AS zone_id,
           json_extract(feature, '$.geometry') AS g
    FROM taxi_zones
),
mapped AS (SELECT DISTINCT zone_id FROM zones WHERE zone_id IS NOT NULL AND g IS NOT NULL AND json_type(g) <> 'NULL'),
tagged AS (
    SELECT *, list_filter([
        CASE WHEN NOT coalesce(pickup_ts BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-11-30 23:59:59', false)
             THEN 'outside_period' END,
        CASE WHEN dropoff_ts < pickup_ts THEN 'dropoff_before_pickup' END,
        CASE WHEN pu_zone NOT IN (SELECT zone_id FROM mapped) OR do_zone NOT IN (SELECT zone_id FROM mapped)
             THEN 'unmapped_zone' END,
        CASE WHEN total_amount < 0 THEN 'negative_total' END
    ], lambda r: r IS NOT NULL) AS reasons
    FROM trips
)
SELECT pickup_ts, dropoff_ts, pu_zone, do_zone, total_amount, source_file, reasons FROM tagged WHERE len(reasons) > 0
