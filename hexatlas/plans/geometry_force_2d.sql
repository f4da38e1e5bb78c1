-- Area geometry text with the Z tag and every third coordinate removed.
SELECT row_n,
       CASE WHEN regexp_matches(geom, '^\s*[A-Za-z]+\s+[Zz][\s(]')
            THEN regexp_replace(regexp_replace(geom, '^(\s*[A-Za-z]+)\s+[Zz]', '\1'),
                                '([^\s,()]+\s+[^\s,()]+)\s+[^\s,()]+', '\1', 'g')
            ELSE geom END AS geom_2d
FROM protected_areas
