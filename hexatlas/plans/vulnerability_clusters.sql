-- Local Moran's I of every scored tract over the tracts that share an edge of its outline.
WITH tracts AS (
    SELECT t.fips, t.geom, s.rpl_themes FROM tract_shapes t JOIN tract_scores s ON s.fips = t.fips
    WHERE t.geom IS NOT NULL AND s.rpl_themes > 0
),
rings AS (SELECT fips, unnest(regexp_extract_all(geom, '\(([^()]+)\)', 1)) AS ring FROM tracts),
lists AS (
    SELECT fips, list_transform(string_split(ring, ','), lambda c: [CAST(string_split_regex(trim(c), '\s+')[1] AS DOUBLE),
                                                               CAST(string_split_regex(trim(c), '\s+')[2] AS DOUBLE)]) AS p FROM rings
),
steps AS (SELECT fips, p, unnest(range(1, len(p))) AS k FROM lists),
edges AS (SELECT DISTINCT fips, least(p[k], p[k + 1]) AS a, greatest(p[k], p[k + 1]) AS b FROM steps WHERE p[k] <> p[k + 1]),
pairs AS (SELECT DISTINCT x.fips, y.fips AS other FROM edges x JOIN edges y ON x.a = y.a AND x.b = y.b AND x.fips <> y.fips),
near AS (SELECT p.fips, count(*) AS neighbours, avg(t.rpl_themes) AS neighbour_mean FROM pairs p JOIN tracts t ON t.fips = p.other GROUP BY p.fips)
SELECT t.fips, t.rpl_themes, coalesce(n.neighbours, 0) AS neighbours, n.neighbour_mean,
       (t.rpl_themes - (SELECT avg(rpl_themes) FROM tracts)) * (n.neighbour_mean - (SELECT avg(rpl_themes) FROM tracts))
       / (SELECT nullif(var_pop(rpl_themes), 0) FROM tracts) AS local_i
FROM tracts t LEFT JOIN near n ON n.fips = t.fips
