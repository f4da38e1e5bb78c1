-- Northmark overlay rows with an RGB colour per protection status.
WITH overlay AS (
    SELECT tc.state, tc.fips, tc.h8, r.z AS richness, ac.row_n, ac.unit_nm, s.rpl_themes,
           pa.gap_sts, pa.mang_type, pa.gis_acres, pa.geom
    FROM (SELECT state, fips, lower(h8) AS h8 FROM tract_cells) tc
    JOIN (SELECT fips, rpl_themes FROM tract_scores WHERE rpl_themes > 0) s ON s.fips = tc.fips
    LEFT JOIN richness_cells r ON r.h8 = tc.h8
    LEFT JOIN area_cells ac ON ac.h8 = tc.h8
    LEFT JOIN protected_areas pa ON pa.row_n = ac.row_n
)
SELECT state, fips, h8, richness, row_n, unit_nm, rpl_themes, gap_sts, mang_type, gis_acres, CASE gap_sts WHEN '1' THEN '[38, 51, 61]' WHEN '2' THEN '[135, 150, 71]'
                           WHEN '3' THEN '[189, 207, 114]' WHEN '4' THEN '[109, 110, 109]'
                           ELSE '[211, 211, 211]' END AS rgb_color
FROM overlay WHERE state = 'Northmark'
