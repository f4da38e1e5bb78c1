-- Headline percent with status 1 or 2 for every state.
WITH overlay AS (
    SELECT tc.state, tc.fips, tc.h8, r.z AS richness, ac.row_n, ac.unit_nm, s.rpl_themes,
           pa.gap_sts, pa.mang_type, pa.gis_acres, pa.geom
    FROM (SELECT state, fips, lower(h8) AS h8 FROM tract_cells) tc
    JOIN (SELECT fips, rpl_themes FROM tract_scores WHERE rpl_themes > 0) s ON s.fips = tc.fips
    LEFT JOIN richness_cells r ON r.h8 = tc.h8
    LEFT JOIN area_cells ac ON ac.h8 = tc.h8
    LEFT JOIN protected_areas pa ON pa.row_n = ac.row_n
),
summary AS (
    SELECT state, gap_sts, CAST(count(*) AS DOUBLE) * 73.7327598 * 2.47105 / sum(CAST(count(*) AS DOUBLE) * 73.7327598 * 2.47105) OVER (PARTITION BY state) AS percent
    FROM overlay GROUP BY state, gap_sts
)
SELECT state, round_even(coalesce(sum(percent) FILTER (WHERE gap_sts IN ('1', '2')), 0.0), 3) * 100 AS share_percent
FROM summary GROUP BY state
