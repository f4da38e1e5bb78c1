-- Bounding box of the Northmark county shapes.
WITH c AS (
    SELECT CAST(regexp_extract_all(regexp_replace(shape, '^\s*[A-Za-z]+(\s+[A-Za-z]+)?', ''), '([^\s,()]+)\s+([^\s,()]+)', 1) AS DOUBLE[]) AS xs,
           CAST(regexp_extract_all(regexp_replace(shape, '^\s*[A-Za-z]+(\s+[A-Za-z]+)?', ''), '([^\s,()]+)\s+([^\s,()]+)', 2) AS DOUBLE[]) AS ys
    FROM counties WHERE state = 'Northmark'
)
SELECT min(list_min(xs)) AS xmin, min(list_min(ys)) AS ymin, max(list_max(xs)) AS xmax, max(list_max(ys)) AS ymax FROM c
