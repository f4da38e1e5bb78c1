WITH base AS (
    SELECT DISTINCT lower(h8) AS h8 FROM tract_cells
    WHERE fips IN (SELECT fips FROM tract_scores WHERE rpl_themes > 0) AND regexp_full_match(lower(h8), '[0-9a-f]8[0-9a-f]{13}')
),
guarded AS (SELECT DISTINCT c.h8 FROM area_cells c JOIN protected_areas a USING (row_n) WHERE a.gap_sts IN ('1', '2')),
rich AS (SELECT h8, sum(z) AS total, count(z) AS n FROM richness_cells GROUP BY h8),
levels AS (SELECT unnest(range(3, 8))::INT AS res),
parents AS (
    SELECT res, h8, printf('%015x',
        ((('0x' || h8)::BIGINT & ~(15::BIGINT << 52)) | (res::BIGINT << 52)) | ((1::BIGINT << (3 * (15 - res))) - 1)) AS h3id
    FROM base, levels
)
SELECT res, h3id, count(*) AS cells, count(g.h8) AS protected_cells, sum(total) / nullif(sum(n), 0) AS richness
FROM parents p LEFT JOIN guarded g ON g.h8 = p.h8 LEFT JOIN rich r ON r.h8 = p.h8
GROUP BY res, h3id
