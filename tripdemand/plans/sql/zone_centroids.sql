-- Planar area-weighted centroid per drawable zone id (its highest-numbered drawable feature); NULL for zero area.
-- Shoelace sums per ring relative to the first vertex; shells add and holes subtract whatever their winding.
WITH f AS (
    SELECT feature_no,
           json_extract_string(feature, '$.properties.location_id') AS zone_id,
           CASE json_extract_string(feature, '$.geometry.type')
               WHEN 'Polygon' THEN [CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN CAST(json_extract(feature, '$.geometry.coordinates') AS DOUBLE[][][][])
           END AS parts
    FROM taxi_zones
),
g AS (
    SELECT zone_id, parts, parts[1][1][1][1] AS ox, parts[1][1][1][2] AS oy
    FROM f
    WHERE zone_id IS NOT NULL AND parts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY feature_no DESC) = 1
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
    SELECT zone_id,
           CASE WHEN n < 3 THEN 0 WHEN ri = 1 THEN sign(a) ELSE -sign(a) END AS s, a, mx, my
    FROM ring_sums
),
tot AS (SELECT zone_id, sum(s * a) AS a, sum(s * mx) AS mx, sum(s * my) AS my FROM signed GROUP BY zone_id)
SELECT g.zone_id,
       CASE WHEN tot.a <> 0 THEN tot.mx / (3 * tot.a) + g.ox END AS cx,
       CASE WHEN tot.a <> 0 THEN tot.my / (3 * tot.a) + g.oy END AS cy
FROM g LEFT JOIN tot USING (zone_id)
