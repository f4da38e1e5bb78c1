-- Per tract: distinct cells, protected cells (status 1 or 2), mean richness, kept score.
WITH tc AS (SELECT DISTINCT fips, lower(h8) AS h8 FROM tract_cells),
prot AS (SELECT DISTINCT a.h8 FROM area_cells a JOIN protected_areas p ON p.row_n = a.row_n WHERE p.gap_sts IN ('1', '2')),
per_tract AS (
    SELECT tc.fips, count(*) AS cells, count(prot.h8) AS protected_cells FROM tc LEFT JOIN prot ON prot.h8 = tc.h8 GROUP BY tc.fips
),
rich AS (SELECT tc.fips, avg(r.z) AS richness FROM tc JOIN richness_cells r ON r.h8 = tc.h8 GROUP BY tc.fips),
st AS (SELECT fips, max(state) AS state FROM tract_cells GROUP BY fips)
SELECT p.fips, st.state, p.cells, p.protected_cells, rich.richness,
       (SELECT s.rpl_themes FROM tract_scores s WHERE s.fips = p.fips AND s.rpl_themes > 0) AS rpl_themes
FROM per_tract p JOIN st ON st.fips = p.fips LEFT JOIN rich ON rich.fips = p.fips
