-- Bounding box of area geometries per state having a vertex (Z ignored).
WITH g AS (
    SELECT state_nm, regexp_replace(regexp_replace(geom, '^\s*[A-Za-z]+(\s+[A-Za-z]+)?', ''), '([^\s,()]+\s+[^\s,()]+)\s+[^\s,()]+', '\1', 'g') AS g2 FROM protected_areas
),
c AS (
    SELECT state_nm, CAST(regexp_extract_all(g2, '([^\s,()]+)\s+([^\s,()]+)', 1) AS DOUBLE[]) AS xs,
           CAST(regexp_extract_all(g2, '([^\s,()]+)\s+([^\s,()]+)', 2) AS DOUBLE[]) AS ys FROM g
)
SELECT state_nm, min(list_min(xs)) AS xmin, min(list_min(ys)) AS ymin, max(list_max(xs)) AS xmax, max(list_max(ys)) AS ymax
FROM c GROUP BY state_nm HAVING min(list_min(xs)) IS NOT NULL
