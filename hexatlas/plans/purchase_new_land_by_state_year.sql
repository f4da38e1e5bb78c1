-- Brute force: per trimmed, upper-cased state and close year, the distinct
-- grid cells of the current purchases and those not inside any protected area.
WITH grid AS (
    SELECT sqrt(2 * 737327.598 / (3 * sqrt(3))) AS s
),
current AS (
    SELECT * FROM land_purchases
    QUALIFY row_number() OVER (PARTITION BY tpl_id ORDER BY source_date DESC, fid DESC) = 1
),
shapes AS (
    SELECT 'a' AS src, row_n AS id, CAST(NULL AS VARCHAR) AS tpl_id, geom FROM protected_areas
    UNION ALL
    SELECT 'p', fid, tpl_id, geom FROM current
),
g AS (
    SELECT src, id, tpl_id, upper(trim(geom)) LIKE 'MULTIPOLYGON%' AS multi,
           regexp_replace(regexp_replace(trim(geom), '^[A-Za-z]+(\s+[Zz])?\s*', ''), '\s*([(),])\s*', '\1', 'g') AS body
    FROM shapes WHERE geom IS NOT NULL AND upper(geom) NOT LIKE '%EMPTY%'
),
parts AS (
    SELECT src, id, tpl_id, CASE WHEN multi THEN string_split_regex(regexp_replace(body, '^\(\(\(|\)\)\)$', '', 'g'), '\)\),\(\(')
                                 ELSE [regexp_replace(body, '^\(\(|\)\)$', '', 'g')] END AS p
    FROM g
),
part_rows AS (
    SELECT src, id, tpl_id, i AS part_index, p[i] AS part
    FROM (SELECT src, id, tpl_id, p, generate_subscripts(p, 1) AS i FROM parts)
),
ring_rows AS (
    SELECT src, id, tpl_id, part_index, string_split(rings[j], ',') AS coords
    FROM (SELECT src, id, tpl_id, part_index, rings, generate_subscripts(rings, 1) AS j
          FROM (SELECT src, id, tpl_id, part_index, string_split(part, '),(') AS rings FROM part_rows))
),
edges AS (
    SELECT src, id, tpl_id, part_index,
           CAST(string_split_regex(trim(coords[k]), '\s+')[1] AS DOUBLE) AS x1,
           CAST(string_split_regex(trim(coords[k]), '\s+')[2] AS DOUBLE) AS y1,
           CAST(string_split_regex(trim(coords[k + 1]), '\s+')[1] AS DOUBLE) AS x2,
           CAST(string_split_regex(trim(coords[k + 1]), '\s+')[2] AS DOUBLE) AS y2
    FROM (SELECT src, id, tpl_id, part_index, coords, generate_subscripts(coords, 1) AS k FROM ring_rows)
    WHERE k < len(coords)
),
boxes AS (
    SELECT src, id, tpl_id, part_index, min(least(x1, x2)) AS xmin, max(greatest(x1, x2)) AS xmax,
           min(least(y1, y2)) AS ymin, max(greatest(y1, y2)) AS ymax
    FROM edges GROUP BY src, id, tpl_id, part_index
),
candidate_rows AS (
    SELECT b.*, r FROM boxes b, grid,
         range(CAST(floor(b.ymin / (1.5 * grid.s)) AS BIGINT), CAST(ceil(b.ymax / (1.5 * grid.s)) AS BIGINT) + 1) t(r)
),
candidates AS (
    SELECT c.src, c.id, c.tpl_id, c.part_index, q, c.r,
           (sqrt(3) * grid.s) * (q + c.r / 2.0) AS cx, (1.5 * grid.s) * c.r AS cy
    FROM candidate_rows c, grid,
         range(CAST(floor(c.xmin / (sqrt(3) * grid.s) - c.r / 2.0) AS BIGINT) - 1,
               CAST(ceil(c.xmax / (sqrt(3) * grid.s) - c.r / 2.0) AS BIGINT) + 2) t(q)
),
inside AS (
    SELECT c.src, c.id, c.tpl_id, c.part_index, c.q, c.r
    FROM candidates c JOIN edges e ON e.src = c.src AND e.id = c.id AND e.part_index = c.part_index
    WHERE e.y1 <> e.y2 AND ((e.y1 <= c.cy) <> (e.y2 <= c.cy))
      AND c.cx < e.x1 + (c.cy - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
    GROUP BY c.src, c.id, c.tpl_id, c.part_index, c.q, c.r
    HAVING count(*) % 2 = 1
),
purchase_cells AS (
    SELECT DISTINCT upper(trim(c.state)) AS state, c.close_year, i.q, i.r
    FROM inside i JOIN current c ON c.fid = i.id AND i.src = 'p'
),
area_cells AS (SELECT DISTINCT q, r FROM inside WHERE src = 'a')
SELECT p.state, p.close_year, count(*) AS cells, count(*) - count(a.q) AS new_cells,
       CAST(count(*) - count(a.q) AS DOUBLE) * 73.7327598 * 2.47105 AS new_acres,
       CAST(count(*) - count(a.q) AS DOUBLE) / count(*) AS new_share
FROM purchase_cells p LEFT JOIN area_cells a ON a.q = p.q AND a.r = p.r
GROUP BY p.state, p.close_year
