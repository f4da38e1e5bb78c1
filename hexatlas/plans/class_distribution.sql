-- Box-plot statistics of richness per vulnerability class over complete Northmark rows.
WITH overlay AS (
    SELECT tc.state, tc.fips, tc.h8, r.z AS richness, ac.row_n, ac.unit_nm, s.rpl_themes,
           pa.gap_sts, pa.mang_type, pa.gis_acres, pa.geom
    FROM (SELECT state, fips, lower(h8) AS h8 FROM tract_cells) tc
    JOIN (SELECT fips, rpl_themes FROM tract_scores WHERE rpl_themes > 0) s ON s.fips = tc.fips
    LEFT JOIN richness_cells r ON r.h8 = tc.h8
    LEFT JOIN area_cells ac ON ac.h8 = tc.h8
    LEFT JOIN protected_areas pa ON pa.row_n = ac.row_n
),
complete AS (
    SELECT richness, CASE WHEN rpl_themes > 0 AND rpl_themes <= 0.25 THEN 'Q1-Lowest'
                          WHEN rpl_themes > 0.25 AND rpl_themes <= 0.5 THEN 'Q2-Low'
                          WHEN rpl_themes > 0.5 AND rpl_themes <= 0.75 THEN 'Q3-Medium'
                          WHEN rpl_themes > 0.75 AND rpl_themes <= 1 THEN 'Q4-High' END AS vulnerability
    FROM overlay
    WHERE state = 'Northmark' AND state IS NOT NULL AND fips IS NOT NULL AND h8 IS NOT NULL
      AND richness IS NOT NULL AND row_n IS NOT NULL AND unit_nm IS NOT NULL AND rpl_themes IS NOT NULL
      AND gap_sts IS NOT NULL AND mang_type IS NOT NULL AND gis_acres IS NOT NULL
),
q AS (
    SELECT vulnerability, count(*) AS n, min(richness) AS min,
           quantile_cont(richness, 0.25) AS q1, quantile_cont(richness, 0.5) AS median,
           quantile_cont(richness, 0.75) AS q3, max(richness) AS max
    FROM complete GROUP BY vulnerability
)
SELECT q.vulnerability, n, min, q1, median, q3, max,
       min(c.richness) FILTER (WHERE c.richness >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(c.richness) FILTER (WHERE c.richness <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE c.richness < q1 - 1.5 * (q3 - q1) OR c.richness > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN complete c ON c.vulnerability IS NOT DISTINCT FROM q.vulnerability
GROUP BY q.vulnerability, n, min, q1, median, q3, max
