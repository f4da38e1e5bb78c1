WITH cells AS (
    SELECT DISTINCT state, lower(h8) AS h8 FROM tract_cells WHERE fips IN (SELECT fips FROM tract_scores WHERE rpl_themes > 0)
),
marked AS (
    SELECT state, h8, h8 IN (SELECT c.h8 FROM area_cells c JOIN protected_areas a USING (row_n) WHERE a.gap_sts IN ('1', '2')) AS protected
    FROM cells
),
needed AS (SELECT state, ceil((30 * count(*) - 100 * count(*) FILTER (protected)) / 100) AS n FROM marked GROUP BY state),
best AS (SELECT h8, max(z) AS richness FROM richness_cells GROUP BY h8),
ranked AS (
    SELECT state, row_number() OVER (PARTITION BY state ORDER BY richness DESC NULLS LAST, h8) AS place, h8, richness
    FROM marked LEFT JOIN best USING (h8) WHERE NOT protected
)
SELECT state, place, h8, richness FROM ranked JOIN needed USING (state) WHERE place <= n
