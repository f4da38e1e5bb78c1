-- Newest delivery (greatest source_date, then fid) of every transaction.
SELECT * FROM land_purchases
QUALIFY row_number() OVER (PARTITION BY tpl_id ORDER BY source_date DESC, fid DESC) = 1
