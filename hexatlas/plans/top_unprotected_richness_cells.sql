-- 100 richest overlay cells with no row of status 1 or 2.
WITH overlay AS (
    SELECT tc.state, tc.fips, tc.h8, r.z AS richness, ac.row_n, ac.unit_nm, s.rpl_themes,
           pa.gap_sts, pa.mang_type, pa.gis_acres, pa.geom
    FROM (SELECT state, fips, lower(h8) AS h8 FROM tract_cells) tc
    JOIN (SELECT fips, rpl_themes FROM tract_scores WHERE rpl_themes > 0) s ON s.fips = tc.fips
    LEFT JOIN richness_cells r ON r.h8 = tc.h8
    LEFT JOIN area_cells ac ON ac.h8 = tc.h8
    LEFT JOIN protected_areas pa ON pa.row_n = ac.row_n
)
SELECT h8, max(richness) AS richness FROM overlay GROUP BY h8
HAVING count(*) FILTER (WHERE gap_sts IN ('1', '2')) = 0 AND max(richness) IS NOT NULL
ORDER BY richness DESC, h8 LIMIT 100
