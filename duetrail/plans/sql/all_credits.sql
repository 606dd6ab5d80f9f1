-- Recovered credits, then traced ones, with their place in that order.
-- uses: repeated_detail_payments, traced_credits
SELECT * EXCLUDE (place, value_date, credit), value_date AS paid_at, credit,
    (value_date - (invoiced_at - invoiced_at::DATE))::DATE - invoiced_at::DATE
        AS days_to_collect,
    days_to_collect * credit::DECIMAL(38, 2) AS amount_days,
    [0] || place AS place
FROM repeated_detail_payments WHERE credit IS NOT NULL
UNION ALL BY NAME
SELECT * EXCLUDE (credit_row, place), [1] || place AS place
FROM traced_credits WHERE credit IS NOT NULL
