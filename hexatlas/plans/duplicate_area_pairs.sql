WITH cells AS (SELECT DISTINCT row_n, h8 FROM area_cells WHERE h8 IS NOT NULL AND row_n IN (SELECT row_n FROM protected_areas)),
     sizes AS (SELECT row_n, COUNT(*) AS n FROM cells GROUP BY row_n),
     pairs AS (SELECT a.row_n AS row_n_a, b.row_n AS row_n_b, COUNT(*) AS shared_cells
               FROM cells a JOIN cells b ON a.h8 = b.h8 AND a.row_n < b.row_n GROUP BY ALL)
SELECT row_n_a, row_n_b, shared_cells, shared_cells / (x.n + y.n - shared_cells) AS similarity
FROM pairs JOIN sizes x ON x.row_n = row_n_a JOIN sizes y ON y.row_n = row_n_b
WHERE shared_cells / (x.n + y.n - shared_cells) >= 0.5
