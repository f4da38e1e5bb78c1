-- Areas in NK or EV with status 1 or 2.
SELECT row_n, unit_nm, state_nm, gap_sts, mang_type FROM protected_areas
WHERE state_nm IN ('NK', 'EV') AND gap_sts IN ('1', '2')
