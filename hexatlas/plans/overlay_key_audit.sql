-- Rows each overlay join loses, multiplies or cannot resolve.
SELECT 'tract_cell_repeats' AS "check", (SELECT count(*) FROM tract_cells) - (SELECT count(*) FROM (SELECT DISTINCT state, fips, lower(h8) FROM tract_cells)) AS rows
UNION ALL SELECT 'tract_cells_unscored', count(*) FROM tract_cells t
    WHERE NOT EXISTS (SELECT 1 FROM tract_scores s WHERE s.fips = t.fips AND s.rpl_themes > 0)
UNION ALL SELECT 'cells_without_richness', count(*) FROM (SELECT DISTINCT lower(h8) AS h8 FROM tract_cells) t
    WHERE NOT EXISTS (SELECT 1 FROM richness_cells r WHERE r.h8 = t.h8)
UNION ALL SELECT 'richness_repeated_cells', count(*) FROM (SELECT h8 FROM richness_cells GROUP BY h8 HAVING count(*) > 1)
UNION ALL SELECT 'area_cell_repeats', (SELECT count(*) FROM area_cells) - (SELECT count(*) FROM (SELECT DISTINCT h8, row_n, unit_nm FROM area_cells))
UNION ALL SELECT 'area_cells_unknown_area', count(*) FROM area_cells a
    WHERE NOT EXISTS (SELECT 1 FROM protected_areas p WHERE p.row_n = a.row_n)
UNION ALL SELECT 'scores_missing', count(*) FROM tract_scores WHERE rpl_themes = -999
UNION ALL SELECT 'areas_without_status', count(*) FROM protected_areas WHERE gap_sts IS NULL
