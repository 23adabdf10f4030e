-- Bundled flows as a layer: line, width and a 0-1 intensity over the bundles' trip counts.
WITH params AS (SELECT 30000 AS min_trips, 200 AS top_n),
trips AS (
    SELECT CAST(CAST(PULocationID AS BIGINT) AS VARCHAR) AS pu_zone, CAST(CAST(DOLocationID AS BIGINT) AS VARCHAR) AS do_zone
    FROM yellow_trips
    UNION ALL
    SELECT CAST(CAST(PULocationID AS BIGINT) AS VARCHAR), CAST(CAST(DOLocationID AS BIGINT) AS VARCHAR)
    FROM yellow_trips_legacy
),
od AS (SELECT pu_zone, do_zone, COUNT(*) AS trip_count FROM trips GROUP BY 1, 2),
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
    SELECT zone_id, arg_max_null(geometry, feature_no) AS parts
    FROM zones
    WHERE zone_id IN (SELECT zone_id FROM target_zones)
    GROUP BY zone_id
),
g AS (
    SELECT zone_id, parts, parts[1][1][1][1] AS ox, parts[1][1][1][2] AS oy
    FROM polygons
    WHERE parts IS NOT NULL AND zone_id IN (SELECT pu_zone FROM od)
),
p AS (SELECT zone_id, ox, oy, parts, unnest(range(1, len(parts) + 1)) AS pi FROM g),
r AS (SELECT zone_id, ox, oy, parts[pi] AS part, unnest(range(1, len(parts[pi]) + 1)) AS ri FROM p),
v AS (
    SELECT zone_id, ox, oy, ri, ring, n, unnest(range(1, n + 1)) AS vi
    FROM (SELECT *, part[ri] AS ring, len(part[ri]) AS n FROM r)
),
e AS (
    SELECT zone_id, ri, n,
           ring[vi][1] - ox AS x0, ring[vi][2] - oy AS y0,
           ring[vi % n + 1][1] - ox AS x1, ring[vi % n + 1][2] - oy AS y1
    FROM v
),
ring_sums AS (
    SELECT zone_id, ri, n,
           sum(x0 * y1 - x1 * y0) AS a,
           sum((x0 + x1) * (x0 * y1 - x1 * y0)) AS mx,
           sum((y0 + y1) * (x0 * y1 - x1 * y0)) AS my
    FROM e GROUP BY ALL
),
signed AS (
    SELECT zone_id, CASE WHEN n < 3 THEN 0 WHEN ri = 1 THEN sign(a) ELSE -sign(a) END AS s, a, mx, my
    FROM ring_sums
),
tot AS (SELECT zone_id, sum(s * a) AS a, sum(s * mx) AS mx, sum(s * my) AS my FROM signed GROUP BY zone_id),
centroids AS (
    SELECT g.zone_id, tot.mx / (3 * tot.a) + g.ox AS x, tot.my / (3 * tot.a) + g.oy AS y
    FROM g JOIN tot USING (zone_id)
    WHERE tot.a <> 0
),
kept AS (
    SELECT od.pu_zone, od.do_zone, od.trip_count, a.x AS pu_x, a.y AS pu_y, b.x AS do_x, b.y AS do_y
    FROM od
    JOIN centroids a ON a.zone_id = od.pu_zone
    JOIN centroids b ON b.zone_id = od.do_zone
    WHERE od.trip_count >= (SELECT min_trips FROM params) AND od.pu_zone <> od.do_zone
    ORDER BY od.trip_count DESC, od.pu_zone, od.do_zone
    LIMIT (SELECT top_n FROM params)
),
rng AS (SELECT min(trip_count) AS lo, max(trip_count) AS hi FROM kept)
,
flows AS (
    SELECT pu_zone, do_zone, trip_count,
           CASE WHEN hi > lo THEN 0.5 + 4.5 * (trip_count - lo) / (hi - lo) ELSE 1.0 END AS linewidth,
           pu_x, pu_y, do_x, do_y
    FROM kept, rng
),
bundled AS (
    SELECT round(pu_x, 4) AS pu_x, round(pu_y, 4) AS pu_y, round(do_x, 4) AS do_x, round(do_y, 4) AS do_y,
           CAST(sum(trip_count) AS BIGINT) AS trip_count, avg(linewidth) AS linewidth,
           arg_min({'x': pu_x, 'y': pu_y}, (-trip_count, pu_zone, do_zone)) AS pu_centroid,
           arg_min({'x': do_x, 'y': do_y}, (-trip_count, pu_zone, do_zone)) AS do_centroid
    FROM flows
    GROUP BY 1, 2, 3, 4
),
brng AS (SELECT min(trip_count) AS lo, max(trip_count) AS hi FROM bundled)
SELECT pu_x, pu_y, do_x, do_y, [[pu_centroid.x, pu_centroid.y], [do_centroid.x, do_centroid.y]] AS line,
       trip_count, linewidth,
       CASE WHEN hi > lo THEN CAST(trip_count - lo AS DOUBLE) / (hi - lo) ELSE 0.0 END AS intensity
FROM bundled, brng
