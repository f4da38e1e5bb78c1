-- Longitude/latitude of every vertex of every purchase (one fid once): inverse
-- Albers equal-area conic on GRS80, parallels 29.5/45.5, origin 23N 96W;
-- latitude from the authalic series followed by one Newton step.
WITH e AS (
    SELECT 6378137.0 AS a, sqrt(2 * (1 / 298.257222101) - (1 / 298.257222101) ^ 2) AS e,
           2 * (1 / 298.257222101) - (1 / 298.257222101) ^ 2 AS e2
),
qs AS (
    SELECT a, e, e2,
           cos(radians(29.5)) / sqrt(1 - e2 * sin(radians(29.5)) ^ 2) AS m1,
           cos(radians(45.5)) / sqrt(1 - e2 * sin(radians(45.5)) ^ 2) AS m2,
           (1 - e2) * (sin(radians(23.0)) / (1 - e2 * sin(radians(23.0)) ^ 2)
               - ln((1 - e * sin(radians(23.0))) / (1 + e * sin(radians(23.0)))) / (2 * e)) AS q0,
           (1 - e2) * (sin(radians(29.5)) / (1 - e2 * sin(radians(29.5)) ^ 2)
               - ln((1 - e * sin(radians(29.5))) / (1 + e * sin(radians(29.5)))) / (2 * e)) AS q1,
           (1 - e2) * (sin(radians(45.5)) / (1 - e2 * sin(radians(45.5)) ^ 2)
               - ln((1 - e * sin(radians(45.5))) / (1 + e * sin(radians(45.5)))) / (2 * e)) AS q2,
           (1 - e2) * (1 / (1 - e2) - ln((1 - e) / (1 + e)) / (2 * e)) AS qp
    FROM e
),
k AS (
    SELECT *, (m1 * m1 - m2 * m2) / (q2 - q1) AS n FROM qs
),
cone AS (
    SELECT *, m1 * m1 + n * q1 AS c, a * sqrt(m1 * m1 + n * q1 - n * q0) / n AS rho0 FROM k
),
g AS (
    SELECT fid, upper(trim(geom)) LIKE 'MULTIPOLYGON%' AS multi,
           regexp_replace(regexp_replace(trim(geom), '^[A-Za-z]+(\s+[Zz])?\s*', ''), '\s*([(),])\s*', '\1', 'g') AS body
    FROM (SELECT fid, any_value(geom) AS geom FROM land_purchases GROUP BY fid)
    WHERE geom IS NOT NULL AND upper(geom) NOT LIKE '%EMPTY%'
),
parts AS (
    SELECT fid, CASE WHEN multi THEN string_split_regex(regexp_replace(body, '^\(\(\(|\)\)\)$', '', 'g'), '\)\),\(\(')
                     ELSE [regexp_replace(body, '^\(\(|\)\)$', '', 'g')] END AS p
    FROM g
),
part_rows AS (SELECT fid, i AS part_index, p[i] AS part FROM (SELECT fid, p, generate_subscripts(p, 1) AS i FROM parts)),
ring_rows AS (
    SELECT fid, part_index, j AS ring_index, string_split(rings[j], ',') AS coords
    FROM (SELECT fid, part_index, rings, generate_subscripts(rings, 1) AS j
          FROM (SELECT fid, part_index, string_split(part, '),(') AS rings FROM part_rows))
),
xy AS (
    SELECT fid, part_index, ring_index, v AS vertex_index,
           CAST(string_split_regex(trim(coords[v]), '\s+')[1] AS DOUBLE) AS x,
           CAST(string_split_regex(trim(coords[v]), '\s+')[2] AS DOUBLE) AS y
    FROM (SELECT fid, part_index, ring_index, coords, generate_subscripts(coords, 1) AS v FROM ring_rows)
),
inv AS (
    SELECT xy.*, cone.*,
           atan2(x, rho0 - y) AS theta,
           (c - (x * x + (rho0 - y) * (rho0 - y)) * (n / a) ^ 2) / n AS q
    FROM xy, cone
),
series AS (
    SELECT *, asin(greatest(-1.0, least(1.0, q / qp))) AS beta FROM inv
),
phi0 AS (
    SELECT *, beta + (e2 / 3 + 31 * e2 ^ 2 / 180 + 517 * e2 ^ 3 / 5040) * sin(2 * beta)
                   + (23 * e2 ^ 2 / 360 + 251 * e2 ^ 3 / 3780) * sin(4 * beta)
                   + (761 * e2 ^ 3 / 45360) * sin(6 * beta) AS phi
    FROM series
)
SELECT fid, CAST(part_index - 1 AS INTEGER) AS part_index, CAST(ring_index - 1 AS INTEGER) AS ring_index,
       CAST(vertex_index - 1 AS INTEGER) AS vertex_index,
       -96.0 + degrees(theta / n) AS lon,
       degrees(phi + (1 - e2 * sin(phi) ^ 2) ^ 2 / (2 * cos(phi)) * (
           q / (1 - e2) - sin(phi) / (1 - e2 * sin(phi) ^ 2)
           + ln((1 - e * sin(phi)) / (1 + e * sin(phi))) / (2 * e))) AS lat
FROM phi0
