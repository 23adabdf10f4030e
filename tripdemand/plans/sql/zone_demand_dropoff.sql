-- Average daily dropoffs per zone: trips over the number of distinct pickup dates.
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
),
counts AS (SELECT do_zone AS zone_id, COUNT(*) AS n FROM trips GROUP BY 1),
days AS (SELECT COUNT(DISTINCT CAST(pickup_ts AS DATE)) AS d FROM trips)
SELECT c.zone_id, p.geometry, CAST(c.n AS DOUBLE) / (SELECT d FROM days) AS dropoff_count
FROM counts c LEFT JOIN polygons p USING (zone_id)
