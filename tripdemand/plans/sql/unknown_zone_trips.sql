-- Pickups and drop-offs per zone id that no feature can draw.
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
mapped AS (SELECT DISTINCT zone_id FROM zones WHERE zone_id IS NOT NULL AND geometry IS NOT NULL),
ends AS (
    SELECT pu_zone AS zone_id, 1 AS pu, 0 AS dof FROM trips
    UNION ALL SELECT do_zone, 0, 1 FROM trips
)
SELECT zone_id, CAST(SUM(pu) AS BIGINT) AS pickups, CAST(SUM(dof) AS BIGINT) AS dropoffs
FROM ends WHERE zone_id NOT IN (SELECT zone_id FROM mapped)
GROUP BY zone_id
