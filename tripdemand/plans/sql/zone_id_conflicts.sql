-- Zone ids carried by two or more features.
SELECT json_extract_string(feature, '$.properties.location_id') AS zone_id, COUNT(*) AS n_features,
       list(feature_no ORDER BY feature_no) AS feature_nos
FROM taxi_zones
WHERE json_extract_string(feature, '$.properties.location_id') IS NOT NULL
GROUP BY 1
HAVING COUNT(*) >= 2
