-- Protection-status area shares of Northmark at resolution 10.
WITH t AS (
    SELECT unnest(h10) AS h10 FROM tract_cells_fine
    WHERE fips IN (SELECT DISTINCT fips FROM tract_cells WHERE state = 'Northmark')
),
p AS (
    SELECT a.h10, pa.gap_sts FROM (SELECT row_n, unnest(h10) AS h10 FROM area_cells_fine) a
    JOIN protected_areas pa ON pa.row_n = a.row_n
)
SELECT p.gap_sts, CAST(count(*) AS DOUBLE) * 0.015047502 * 2.47105 AS area, area / sum(area) OVER () AS area_percent
FROM t LEFT JOIN p ON p.h10 = t.h10 GROUP BY p.gap_sts
