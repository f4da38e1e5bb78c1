-- Area, mean richness, mean score and share per protection status in Northmark.
WITH overlay AS (
    SELECT tc.state, tc.fips, tc.h8, r.z AS richness, ac.row_n, ac.unit_nm, s.rpl_themes,
           pa.gap_sts, pa.mang_type, pa.gis_acres, pa.geom
    FROM (SELECT state, fips, lower(h8) AS h8 FROM tract_cells) tc
    JOIN (SELECT fips, rpl_themes FROM tract_scores WHERE rpl_themes > 0) s ON s.fips = tc.fips
    LEFT JOIN richness_cells r ON r.h8 = tc.h8
    LEFT JOIN area_cells ac ON ac.h8 = tc.h8
    LEFT JOIN protected_areas pa ON pa.row_n = ac.row_n
)
SELECT gap_sts AS category, CAST(count(*) AS DOUBLE) * 73.7327598 * 2.47105 AS acres, avg(richness) AS richness,
       avg(rpl_themes) AS social_vulnerability, acres / sum(acres) OVER () AS percent
FROM overlay WHERE state = 'Northmark' GROUP BY gap_sts
