-- Fill colour of every area by protection status and by manager type.
SELECT row_n,
       CASE gap_sts WHEN '1' THEN '#26633d' WHEN '2' THEN '#879647' WHEN '3' THEN '#bdcf72'
                    WHEN '4' THEN '#6d6e6d' ELSE '#D3D3D3' END AS gap_color,
       CASE mang_type WHEN 'JNT' THEN '#DAB0AE' WHEN 'TERR' THEN '#A1B03D' WHEN 'STAT' THEN '#A1B03D'
                      WHEN 'FED' THEN '#529642' WHEN 'UNK' THEN '#bbbbbb' WHEN 'LOC' THEN '#365591'
                      WHEN 'PVT' THEN '#7A3F1A' WHEN 'DIST' THEN '#0096FF' WHEN 'TRIB' THEN '#BF40BF'
                      WHEN 'NGO' THEN '#D77031' ELSE '#D3D3D3' END AS manager_color
FROM protected_areas
