-- Brute force: every delivered purchase row (repeats kept) times the grid
-- cells of each part of its geometry, with the cell id and the hexagon outline.
WITH grid AS (
    SELECT sqrt(2 * 737327.598 / (3 * sqrt(3))) AS s
),
shapes AS (SELECT fid AS id, any_value(geom) AS geom FROM land_purchases GROUP BY fid),
g AS (
    SELECT id, upper(trim(geom)) LIKE 'MULTIPOLYGON%' AS multi,
           regexp_replace(regexp_replace(trim(geom), '^[A-Za-z]+(\s+[Zz])?\s*', ''), '\s*([(),])\s*', '\1', 'g') AS body
    FROM shapes WHERE geom IS NOT NULL AND upper(geom) NOT LIKE '%EMPTY%'
),
parts AS (
    SELECT id, CASE WHEN multi THEN string_split_regex(regexp_replace(body, '^\(\(\(|\)\)\)$', '', 'g'), '\)\),\(\(')
                    ELSE [regexp_replace(body, '^\(\(|\)\)$', '', 'g')] END AS p
    FROM g
),
part_rows AS (SELECT id, i AS part_index, p[i] AS part FROM (SELECT id, p, generate_subscripts(p, 1) AS i FROM parts)),
ring_rows AS (
    SELECT id, part_index, string_split(rings[j], ',') AS coords
    FROM (SELECT id, part_index, rings, generate_subscripts(rings, 1) AS j
          FROM (SELECT id, part_index, string_split(part, '),(') AS rings FROM part_rows))
),
edges AS (
    SELECT id, part_index,
           CAST(string_split_regex(trim(coords[k]), '\s+')[1] AS DOUBLE) AS x1,
           CAST(string_split_regex(trim(coords[k]), '\s+')[2] AS DOUBLE) AS y1,
           CAST(string_split_regex(trim(coords[k + 1]), '\s+')[1] AS DOUBLE) AS x2,
           CAST(string_split_regex(trim(coords[k + 1]), '\s+')[2] AS DOUBLE) AS y2
    FROM (SELECT id, part_index, coords, generate_subscripts(coords, 1) AS k FROM ring_rows)
    WHERE k < len(coords)
),
boxes AS (
    SELECT id, part_index, min(least(x1, x2)) AS xmin, max(greatest(x1, x2)) AS xmax,
           min(least(y1, y2)) AS ymin, max(greatest(y1, y2)) AS ymax
    FROM edges GROUP BY id, part_index
),
candidate_rows AS (
    SELECT b.*, r FROM boxes b, grid,
         range(CAST(floor(b.ymin / (1.5 * grid.s)) AS BIGINT), CAST(ceil(b.ymax / (1.5 * grid.s)) AS BIGINT) + 1) t(r)
),
candidates AS (
    SELECT c.id, c.part_index, q, c.r,
           (sqrt(3) * grid.s) * (q + c.r / 2.0) AS cx, (1.5 * grid.s) * c.r AS cy
    FROM candidate_rows c, grid,
         range(CAST(floor(c.xmin / (sqrt(3) * grid.s) - c.r / 2.0) AS BIGINT) - 1,
               CAST(ceil(c.xmax / (sqrt(3) * grid.s) - c.r / 2.0) AS BIGINT) + 2) t(q)
),
inside AS (
    SELECT c.id, c.part_index, c.q, c.r, any_value(c.cx) AS cx, any_value(c.cy) AS cy
    FROM candidates c JOIN edges e ON e.id = c.id AND e.part_index = c.part_index
    WHERE e.y1 <> e.y2 AND ((e.y1 <= c.cy) <> (e.y2 <= c.cy))
      AND c.cx < e.x1 + (c.cy - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY c.id, c.part_index, c.q, c.r
    HAVING count(*) % 2 = 1
),
cells AS (
    SELECT i.id, '8_' || CAST(i.q AS VARCHAR) || '_' || CAST(i.r AS VARCHAR) AS h8,
           'POLYGON ((' || array_to_string(list_transform(range(7), lambda k: printf('%.3f %.3f',
               i.cx + grid.s * cos(radians(30 + 60 * (k % 6))), i.cy + grid.s * sin(radians(30 + 60 * (k % 6))))), ', ') || '))' AS geom
    FROM inside i, grid
)
SELECT lp.fid, lp.tpl_id, lp.state, lp.county, lp.municipality, lp.site_name, lp.reported_acres, lp.close_year, lp.close_date, lp.owner_name, lp.owner_type, lp.manager_name, lp.manager_type, lp.purchase_type, lp.easementholder_name, lp.easementholder_type, lp.public_access_type, lp.purpose_type, lp.duration_type, lp.data_provider, lp.data_source, lp.source_date, lp.data_aggregator, lp.comments, lp.amount, lp.program_id, lp.program_name, lp.sponsor_id, lp.sponsor_name, lp.sponsor_type, cells.h8, cells.geom
FROM land_purchases lp JOIN cells ON cells.id = lp.fid
