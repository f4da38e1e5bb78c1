-- Bounding box of all vertices of the areas in NK (Z ignored).
WITH g AS (
    SELECT regexp_replace(regexp_replace(geom, '^\s*[A-Za-z]+(\s+[A-Za-z]+)?', ''), '([^\s,()]+\s+[^\s,()]+)\s+[^\s,()]+', '\1', 'g') AS g2 FROM protected_areas WHERE state_nm IN ('NK')
),
c AS (
    SELECT CAST(regexp_extract_all(g2, '([^\s,()]+)\s+([^\s,()]+)', 1) AS DOUBLE[]) AS xs,
           CAST(regexp_extract_all(g2, '([^\s,()]+)\s+([^\s,()]+)', 2) AS DOUBLE[]) AS ys FROM g
)
SELECT min(list_min(xs)) AS xmin, min(list_min(ys)) AS ymin, max(list_max(xs)) AS xmax, max(list_max(ys)) AS ymax FROM c
