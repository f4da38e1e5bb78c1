-- Brute force: grid cells (resolution 7) of the Lakeshire county shapes, whose
-- longitude/latitude vertices are projected with the forward Albers
-- equal-area conic (GRS80, 29.5/45.5, origin 23N 96W) before the
-- centre-in-polygon test over each part's bounding box.
WITH grid AS (
    SELECT sqrt(2 * (CAST(737327.598 AS DOUBLE) * 7.0) / (3 * sqrt(3))) AS s
),
e AS (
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
               - ln((1 - e * sin(radians(45.5))) / (1 + e * sin(radians(45.5)))) / (2 * e)) AS q2
    FROM e
),
k AS (SELECT *, (m1 * m1 - m2 * m2) / (q2 - q1) AS n FROM qs),
cone AS (SELECT *, m1 * m1 + n * q1 AS c, a * sqrt(m1 * m1 + n * q1 - n * q0) / n AS rho0 FROM k),
shapes AS (SELECT fips, state, county, shape AS geom FROM counties WHERE state = 'Lakeshire'),
g AS (
    SELECT fips, state, county, upper(trim(geom)) LIKE 'MULTIPOLYGON%' AS multi,
           regexp_replace(regexp_replace(trim(geom), '^[A-Za-z]+(\s+[Zz])?\s*', ''), '\s*([(),])\s*', '\1', 'g') AS body
    FROM shapes WHERE geom IS NOT NULL AND upper(geom) NOT LIKE '%EMPTY%'
),
parts AS (
    SELECT fips, state, county, CASE WHEN multi THEN string_split_regex(regexp_replace(body, '^\(\(\(|\)\)\)$', '', 'g'), '\)\),\(\(')
                                     ELSE [regexp_replace(body, '^\(\(|\)\)$', '', 'g')] END AS p
    FROM g
),
part_rows AS (
    SELECT fips, state, county, i AS part_index, p[i] AS part
    FROM (SELECT fips, state, county, p, generate_subscripts(p, 1) AS i FROM parts)
),
ring_rows AS (
    SELECT fips, state, county, part_index, string_split(rings[j], ',') AS coords
    FROM (SELECT fips, state, county, part_index, rings, generate_subscripts(rings, 1) AS j
          FROM (SELECT fips, state, county, part_index, string_split(part, '),(') AS rings FROM part_rows))
),
lonlat_edges AS (
    SELECT fips, state, county, part_index,
           CAST(string_split_regex(trim(coords[k]), '\s+')[1] AS DOUBLE) AS lon1,
           CAST(string_split_regex(trim(coords[k]), '\s+')[2] AS DOUBLE) AS lat1,
           CAST(string_split_regex(trim(coords[k + 1]), '\s+')[1] AS DOUBLE) AS lon2,
           CAST(string_split_regex(trim(coords[k + 1]), '\s+')[2] AS DOUBLE) AS lat2
    FROM (SELECT fips, state, county, part_index, coords, generate_subscripts(coords, 1) AS k FROM ring_rows)
    WHERE k < len(coords)
),
projected AS (
    SELECT l.*,
           (a / n) * sqrt(c - n * ((1 - e2) * (sin(radians(lat1)) / (1 - e2 * sin(radians(lat1)) * sin(radians(lat1)))
               - (1 / (2 * e)) * ln((1 - e * sin(radians(lat1))) / (1 + e * sin(radians(lat1))))))) AS rho1,
           n * radians(lon1 - (-96.0)) AS t1,
           (a / n) * sqrt(c - n * ((1 - e2) * (sin(radians(lat2)) / (1 - e2 * sin(radians(lat2)) * sin(radians(lat2)))
               - (1 / (2 * e)) * ln((1 - e * sin(radians(lat2))) / (1 + e * sin(radians(lat2))))))) AS rho2,
           n * radians(lon2 - (-96.0)) AS t2,
           rho0
    FROM lonlat_edges l, cone
),
edges AS (
    SELECT fips, state, county, part_index,
           rho1 * sin(t1) AS x1, rho0 - rho1 * cos(t1) AS y1, rho2 * sin(t2) AS x2, rho0 - rho2 * cos(t2) AS y2
    FROM projected
),
boxes AS (
    SELECT fips, state, county, part_index, min(least(x1, x2)) AS xmin, max(greatest(x1, x2)) AS xmax,
           min(least(y1, y2)) AS ymin, max(greatest(y1, y2)) AS ymax
    FROM edges GROUP BY fips, state, county, part_index
),
candidate_rows AS (
    SELECT b.*, r FROM boxes b, grid,
         range(CAST(floor(b.ymin / (1.5 * grid.s)) AS BIGINT), CAST(ceil(b.ymax / (1.5 * grid.s)) AS BIGINT) + 1) t(r)
),
candidates AS (
    SELECT c.fips, c.state, c.county, c.part_index, q, c.r,
           (sqrt(3) * grid.s) * (q + c.r / 2.0) AS cx, (1.5 * grid.s) * c.r AS cy
    FROM candidate_rows c, grid,
         range(CAST(floor(c.xmin / (sqrt(3) * grid.s) - c.r / 2.0) AS BIGINT) - 1,
               CAST(ceil(c.xmax / (sqrt(3) * grid.s) - c.r / 2.0) AS BIGINT) + 2) t(q)
),
inside AS (
    SELECT c.fips, c.state, c.county, c.part_index, c.q, c.r
    FROM candidates c JOIN edges e ON e.fips = c.fips AND e.part_index = c.part_index
    WHERE e.y1 <> e.y2 AND ((e.y1 <= c.cy) <> (e.y2 <= c.cy))
      AND c.cx < e.x1 + (c.cy - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY c.fips, c.state, c.county, c.part_index, c.q, c.r
    HAVING count(*) % 2 = 1
)
SELECT DISTINCT fips, state, county, q, r, '7_' || CAST(q AS VARCHAR) || '_' || CAST(r AS VARCHAR) AS cell FROM inside
