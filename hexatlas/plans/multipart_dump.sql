-- One row per polygon part with its ring and vertex counts.
WITH g AS (
    SELECT row_n, upper(geom) LIKE 'MULTIPOLYGON%' AS multi,
           regexp_replace(trim(geom), '^[A-Za-z]+(\s+[Zz])?\s*', '') AS body
    FROM protected_areas WHERE geom IS NOT NULL AND upper(geom) NOT LIKE '%EMPTY%'
),
p AS (
    SELECT row_n, CASE WHEN multi THEN string_split_regex(regexp_replace(body, '^\(\(\(|\)\)\)$', '', 'g'), '\)\)\s*,\s*\(\(')
                       ELSE [regexp_replace(body, '^\(\(|\)\)$', '', 'g')] END AS parts
    FROM g
)
SELECT row_n, CAST(i - 1 AS INTEGER) AS part_index,
       CAST(len(string_split_regex(parts[i], '\)\s*,\s*\(')) AS INTEGER) AS rings,
       CAST(len(string_split(parts[i], ',')) AS INTEGER) AS vertices
FROM (SELECT row_n, parts, generate_subscripts(parts, 1) AS i FROM p)
