-- Vertex rows (part, ring, vertex, x, y) of every area geometry, Z dropped.
WITH g AS (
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
    SELECT row_n, part_index, j AS ring_index, rings[j] AS ring
    FROM (SELECT row_n, part_index, rings, generate_subscripts(rings, 1) AS j
          FROM (SELECT row_n, part_index, string_split(part, '),(') AS rings FROM part_rows))
),
vertex_rows AS (
    SELECT row_n, part_index, ring_index, k AS vertex_index, trim(coords[k]) AS c
    FROM (SELECT row_n, part_index, ring_index, coords, generate_subscripts(coords, 1) AS k
          FROM (SELECT row_n, part_index, ring_index, string_split(ring, ',') AS coords FROM ring_rows))
)
SELECT row_n, CAST(part_index - 1 AS INTEGER) AS part_index, CAST(ring_index - 1 AS INTEGER) AS ring_index,
       CAST(vertex_index - 1 AS INTEGER) AS vertex_index,
       CAST(string_split_regex(c, '\s+')[1] AS DOUBLE) AS x, CAST(string_split_regex(c, '\s+')[2] AS DOUBLE) AS y
FROM vertex_rows
