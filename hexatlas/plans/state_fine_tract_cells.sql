-- Fine cells of the Northmark tracts, one row per array element.
SELECT fips, unnest(h10) AS h10 FROM tract_cells_fine
WHERE fips IN (SELECT DISTINCT fips FROM tract_cells WHERE state = 'Northmark')
