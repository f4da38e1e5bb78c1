WITH bought AS (
    SELECT * FROM land_purchases
    QUALIFY row_number() OVER (PARTITION BY tpl_id ORDER BY source_date DESC, fid DESC) = 1
),
passed AS (SELECT *, upper(trim(state)) AS st, upper(trim(jurisdiction)) AS place FROM landvote WHERE status = 'Pass'),
terms AS (
    SELECT m.*, (
        SELECT min(n.vote_date) FROM passed n
        WHERE n.st = m.st AND n.jurisdiction_type = m.jurisdiction_type AND n.vote_date > m.vote_date
          AND (m.jurisdiction_type = 'State' OR n.place = m.place)
    ) AS until
    FROM passed m
)
SELECT m.measure_id, m.funds_approved, count(p.tpl_id) AS purchases,
       coalesce(sum(p.reported_acres), 0) AS acres, coalesce(sum(p.amount), 0) AS amount
FROM terms m
LEFT JOIN bought p
    ON upper(trim(p.state)) = m.st AND p.close_date >= m.vote_date AND (m.until IS NULL OR p.close_date < m.until)
    AND CASE m.jurisdiction_type WHEN 'State' THEN true WHEN 'County' THEN upper(trim(p.county)) = m.place
        WHEN 'Municipal' THEN upper(trim(p.municipality)) = m.place ELSE false END
GROUP BY m.measure_id, m.funds_approved
