-- Reported and geometric acres per protection status of the areas in NK.
SELECT gap_sts, sum(gis_acres) AS acres, sum(shape_area) * 0.000247105 AS area
FROM protected_areas WHERE state_nm = 'NK' GROUP BY gap_sts ORDER BY gap_sts NULLS LAST
