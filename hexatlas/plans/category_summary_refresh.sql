-- Protection-status summary of every state for two deliveries of the areas, side by side.
WITH cells AS (
    SELECT tc.state, s.rpl_themes, r.z AS richness, ac.row_n
    FROM (SELECT state, fips, lower(h8) AS h8 FROM tract_cells) tc
    JOIN (SELECT fips, rpl_themes FROM tract_scores WHERE rpl_themes > 0) s ON s.fips = tc.fips
    LEFT JOIN richness_cells r ON r.h8 = tc.h8
    LEFT JOIN area_cells ac ON ac.h8 = tc.h8
),
earlier AS (
    SELECT state, gap_sts AS category, CAST(count(*) AS DOUBLE) * 73.7327598 * 2.47105 AS acres
    FROM cells LEFT JOIN protected_areas_previous pa ON pa.row_n = cells.row_n GROUP BY state, gap_sts
),
later AS (
    SELECT state, gap_sts AS category, CAST(count(*) AS DOUBLE) * 73.7327598 * 2.47105 AS acres, avg(richness) AS richness,
           avg(rpl_themes) AS social_vulnerability, acres / sum(acres) OVER (PARTITION BY state) AS percent
    FROM cells LEFT JOIN protected_areas pa ON pa.row_n = cells.row_n GROUP BY state, gap_sts
)
SELECT coalesce(l.state, e.state) AS state, coalesce(l.category, e.category) AS category, coalesce(e.acres, 0) AS previous_acres,
       coalesce(l.acres, 0) AS acres, l.richness, l.social_vulnerability, coalesce(l.percent, 0) AS percent
FROM later l FULL JOIN earlier e ON l.state IS NOT DISTINCT FROM e.state AND l.category IS NOT DISTINCT FROM e.category
