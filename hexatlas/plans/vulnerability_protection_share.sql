-- Area and status-1-or-2 area per vulnerability class, all states.
WITH overlay AS (
    SELECT tc.state, tc.fips, tc.h8, r.z AS richness, ac.row_n, ac.unit_nm, s.rpl_themes,
           pa.gap_sts, pa.mang_type, pa.gis_acres, pa.geom
    FROM (SELECT state, fips, lower(h8) AS h8 FROM tract_cells) tc
    JOIN (SELECT fips, rpl_themes FROM tract_scores WHERE rpl_themes > 0) s ON s.fips = tc.fips
    LEFT JOIN richness_cells r ON r.h8 = tc.h8
    LEFT JOIN area_cells ac ON ac.h8 = tc.h8
    LEFT JOIN protected_areas pa ON pa.row_n = ac.row_n
),
classed AS (
    SELECT gap_sts, CASE WHEN rpl_themes > 0 AND rpl_themes <= 0.25 THEN 'Q1-Lowest'
                         WHEN rpl_themes > 0.25 AND rpl_themes <= 0.5 THEN 'Q2-Low'
                         WHEN rpl_themes > 0.5 AND rpl_themes <= 0.75 THEN 'Q3-Medium'
                         WHEN rpl_themes > 0.75 AND rpl_themes <= 1 THEN 'Q4-High' END AS vulnerability
    FROM overlay
)
SELECT vulnerability, CAST(count(*) AS DOUBLE) * 73.7327598 * 2.47105 AS acres,
       CAST(count(*) FILTER (WHERE gap_sts IN ('1', '2')) AS DOUBLE) * 73.7327598 * 2.47105 AS protected_acres,
       100 * protected_acres / acres AS protected_percent
FROM classed GROUP BY vulnerability
