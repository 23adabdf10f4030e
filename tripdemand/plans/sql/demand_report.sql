-- Monthly pickups and drop-offs per zone, borough and city, with the change from the month before.
WITH trips AS (
  SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, PULocationID AS pu, DOLocationID AS do_
  FROM yellow_trips
  UNION ALL
  SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID FROM yellow_trips_legacy
),
ends AS (
  SELECT date_trunc('month', pickup)::DATE AS month, pu::VARCHAR AS zone_id, 1 AS pickups, 0 AS dropoffs
  FROM trips WHERE pickup BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-11-30 23:59:59'
  UNION ALL
  SELECT date_trunc('month', dropoff)::DATE, do_::VARCHAR, 0, 1
  FROM trips WHERE dropoff BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-11-30 23:59:59'
),
features AS (
  SELECT feature_no, regexp_replace(trim(feature::JSON ->> '$.properties.location_id'), '\.0*$', '') AS zone_id,
    feature::JSON ->> '$.properties.borough' AS borough
  FROM taxi_zones
),
boroughs AS (
  SELECT zone_id, borough FROM features WHERE zone_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY feature_no DESC) = 1
),
named AS (SELECT e.*, b.borough FROM ends e LEFT JOIN boroughs b USING (zone_id)),
report AS (
  SELECT month, 'zone' AS level, borough, zone_id, sum(pickups) AS pickups, sum(dropoffs) AS dropoffs
  FROM named GROUP BY ALL
  UNION ALL
  SELECT month, 'borough', borough, NULL, sum(pickups), sum(dropoffs) FROM named GROUP BY ALL
  UNION ALL
  SELECT month, 'city', NULL, NULL, sum(pickups), sum(dropoffs) FROM named GROUP BY ALL
)
SELECT strftime(r.month, '%Y-%m') AS month, r.level, r.borough, r.zone_id,
  r.pickups::BIGINT AS pickups, r.dropoffs::BIGINT AS dropoffs,
  CASE WHEN r.month > DATE '2024-01-01' THEN (r.pickups - coalesce(p.pickups, 0))::BIGINT END AS change
FROM report r
LEFT JOIN report p ON p.month = r.month - INTERVAL 1 MONTH AND p.level = r.level
  AND p.borough IS NOT DISTINCT FROM r.borough AND p.zone_id IS NOT DISTINCT FROM r.zone_id
