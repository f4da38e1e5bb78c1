-- "All" then every distinct county-table state in code-point order.
SELECT 0 AS position, 'All' AS state
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY state) AS INTEGER), state FROM (SELECT DISTINCT state FROM counties)
