-- Typed zone features: id, name, borough, geometry type and parts-rings-vertices polygon.
SELECT feature_no,
       json_extract_string(feature, '$.properties.location_id') AS zone_id,
       json_extract_string(feature, '$.properties.zone') AS zone_name,
       json_extract_string(feature, '$.properties.borough') AS borough,
       json_extract_string(feature, '$.geometry.type') AS geometry_type,
       CASE json_extract_string(feature, '$.geometry.type')
           WHEN 'Polygon' THEN [CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][][])
       END AS geometry
FROM taxi_zones
