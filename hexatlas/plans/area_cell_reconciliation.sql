-- Each area's reported acres against the acres of its distinct indexed cells.
WITH c AS (SELECT row_n, count(DISTINCT h8) AS cells FROM area_cells GROUP BY row_n)
SELECT p.row_n, coalesce(c.cells, 0) AS cells,
       CAST(coalesce(c.cells, 0) AS DOUBLE) * 73.7327598 * 2.47105 AS cell_acres, p.gis_acres,
       CASE WHEN p.gis_acres IS NOT NULL AND p.gis_acres <> 0
            THEN CAST(coalesce(c.cells, 0) AS DOUBLE) * 73.7327598 * 2.47105 / p.gis_acres END AS ratio
FROM protected_areas p LEFT JOIN c ON c.row_n = p.row_n
