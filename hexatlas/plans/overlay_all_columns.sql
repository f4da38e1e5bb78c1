WITH cells AS (SELECT state, fips, lower(h8) AS h8 FROM tract_cells WHERE state = 'Northmark')
SELECT c.state, c.fips, c.h8, r.z AS richness, b.row_n, b.unit_nm, s.county, s.location, s.e_totpop,
       s.rpl_theme1, s.rpl_theme2, s.rpl_theme3, s.rpl_theme4, s.rpl_themes, a.gap_sts, a.mang_type
FROM cells c
LEFT JOIN richness_cells r ON r.h8 = c.h8
LEFT JOIN area_cells b ON b.h8 = c.h8
JOIN tract_scores s ON s.state = c.state AND s.fips = c.fips AND s.rpl_themes > 0
LEFT JOIN protected_areas a ON a.row_n = b.row_n
