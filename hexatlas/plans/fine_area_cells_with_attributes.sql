-- Fine cells of every known area with its status, areas and state.
SELECT a.row_n, a.h10, p.gap_sts, p.shape_area, p.gis_acres, p.state_nm
FROM (SELECT row_n, unnest(h10) AS h10 FROM area_cells_fine) a JOIN protected_areas p ON p.row_n = a.row_n
