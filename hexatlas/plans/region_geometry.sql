-- County shapes of Northmark.
SELECT state, county, fips, shape AS geom FROM counties WHERE state = 'Northmark'
