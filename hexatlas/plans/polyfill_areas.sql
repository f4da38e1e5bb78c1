-- Brute force: grid cells (resolution 8) whose centre lies inside a part of an
-- area geometry by the even-odd rule, tested for every cell of each part's
-- bounding box against every edge of the part.
WITH grid AS (
    SELECT sqrt(2 * 737327.598 / (3 * sqrt(3))) AS s
),
g AS (
    SELECT row_n, upper(trim(geom)) LIKE 'MULTIPOLYGON%' AS multi,
           regexp_replace(regexp_replace(trim(geom), '^[A-Za-z]+(\s+[Zz])?\s*', ''), '\s*([(),])\s*', '\1', 'g') AS body
    FROM protected_areas WHERE geom IS NOT NULL AND upper(geom) NOT LIKE '%EMPTY%'
),
parts AS (
    SELECT row_n, CASE WHEN multi THEN string_split_regex(regexp_replace(body, '^\(\(\(|\)\)\)$', '', 'g'), '\)\),\(\(')
                       ELSE [regexp_replace(body, '^\(\(|\)\)$', '', 'g')] END AS p
    FROM g
),
part_rows AS (SELECT row_n, i AS part_index, p[i] AS part FROM (SELECT row_n, p, generate_subscripts(p, 1) AS i FROM parts)),
ring_rows AS (
    SELECT row_n, part_index, string_split(rings[j], ',') AS coords
    FROM (SELECT row_n, part_index, rings, generate_subscripts(rings, 1) AS j
          FROM (SELECT row_n, part_index, string_split(part, '),(') AS rings FROM part_rows))
),
edges AS (
    SELECT row_n, part_index,
           CAST(string_split_regex(trim(coords[k]), '\s+')[1] AS DOUBLE) AS x1,
           CAST(string_split_regex(trim(coords[k]), '\s+')[2] AS DOUBLE) AS y1,
           CAST(string_split_regex(trim(coords[k + 1]), '\s+')[1] AS DOUBLE) AS x2,
           CAST(string_split_regex(trim(coords[k + 1]), '\s+')[2] AS DOUBLE) AS y2
    FROM (SELECT row_n, part_index, coords, generate_subscripts(coords, 1) AS k FROM ring_rows)
    WHERE k < len(coords)
),
boxes AS (
    SELECT row_n, part_index, min(least(x1, x2)) AS xmin, max(greatest(x1, x2)) AS xmax,
           min(least(y1, y2)) AS ymin, max(greatest(y1, y2)) AS ymax
    FROM edges GROUP BY row_n, part_index
),
candidate_rows AS (
    SELECT b.*, r FROM boxes b, grid,
         range(CAST(floor(b.ymin / (1.5 * grid.s)) AS BIGINT), CAST(ceil(b.ymax / (1.5 * grid.s)) AS BIGINT) + 1) t(r)
),
candidates AS (
    SELECT c.row_n, c.part_index, q, c.r,
           (sqrt(3) * grid.s) * (q + c.r / 2.0) AS cx, (1.5 * grid.s) * c.r AS cy
    FROM candidate_rows c, grid,
         range(CAST(floor(c.xmin / (sqrt(3) * grid.s) - c.r / 2.0) AS BIGINT) - 1,
               CAST(ceil(c.xmax / (sqrt(3) * grid.s) - c.r / 2.0) AS BIGINT) + 2) t(q)
),
inside AS (
    SELECT c.row_n, c.part_index, c.q, c.r
    FROM candidates c JOIN edges e ON e.row_n = c.row_n AND e.part_index = c.part_index
    WHERE e.y1 <> e.y2 AND ((e.y1 <= c.cy) <> (e.y2 <= c.cy))
      AND c.cx < e.x1 + (c.cy - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY c.row_n, c.part_index, c.q, c.r
    HAVING count(*) % 2 = 1
)
SELECT DISTINCT row_n, q, r, '8_' || CAST(q AS VARCHAR) || '_' || CAST(r AS VARCHAR) AS cell FROM inside
