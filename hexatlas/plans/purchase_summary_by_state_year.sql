-- Current transactions per trimmed, upper-cased state and close year.
WITH cur AS (
    SELECT * FROM land_purchases
    QUALIFY row_number() OVER (PARTITION BY tpl_id ORDER BY source_date DESC, fid DESC) = 1
)
SELECT upper(trim(state)) AS state, close_year, count(*) AS transactions, sum(reported_acres) AS reported_acres,
       sum(amount) AS amount, count(*) FILTER (WHERE purchase_type = 'Fee') AS fee_transactions,
       count(*) FILTER (WHERE purchase_type = 'Easement') AS easement_transactions
FROM cur GROUP BY upper(trim(state)), close_year
