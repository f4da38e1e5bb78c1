-- Per state: distinct scored cells and distinct cells covered by a status-1-or-2 area.
WITH cells AS (
    SELECT DISTINCT t.state, lower(t.h8) AS h8 FROM tract_cells t
    WHERE EXISTS (SELECT 1 FROM tract_scores s WHERE s.fips = t.fips AND s.rpl_themes > 0)
),
prot AS (
    SELECT DISTINCT a.h8 FROM area_cells a JOIN protected_areas p ON p.row_n = a.row_n WHERE p.gap_sts IN ('1', '2')
)
SELECT state, count(*) AS cells, count(prot.h8) AS protected_cells,
       CAST(count(*) AS DOUBLE) * 73.7327598 * 2.47105 AS acres,
       CAST(count(prot.h8) AS DOUBLE) * 73.7327598 * 2.47105 AS protected_acres,
       CAST(count(prot.h8) AS DOUBLE) / count(*) AS protected_share
FROM cells LEFT JOIN prot ON prot.h8 = cells.h8 GROUP BY state
