-- Every credit that a link leads to, with its ledger row and its place in source order.
-- uses: ledger_links, kept_ledger
SELECT m.*, c.src_row AS credit_row, c.paid_at, c.credit,
    (c.paid_at - (m.invoiced_at - m.invoiced_at::DATE))::DATE - m.invoiced_at::DATE
        AS days_to_collect,
    days_to_collect * c.credit::DECIMAL(38, 2) AS amount_days
FROM ledger_links m
LEFT JOIN kept_ledger c ON c.payment_ref = m.payment_ref AND c.credit IS NOT NULL
WHERE m.payment_ref IS NOT NULL AND c.credit IS DISTINCT FROM 0
