-- The full indicator with each recovered details row once, at the mean days of its invoice's links.
-- uses: invoice_indicator, traced_credits, direct_report_unmatched_entries, kept_details
SELECT i.* REPLACE (
    t.total AS invoice_total,
    t.amount_days / nullif(t.total, 0)::DOUBLE AS days_outstanding,
    i.payment - t.total AS payment_gap
)
FROM invoice_indicator i
JOIN (
    SELECT invoice_no, sum(credit) AS total, sum(credit::DOUBLE * days) AS amount_days
    FROM (
        SELECT invoice_no, credit, coalesce(days_to_collect, 0) AS days FROM traced_credits
        UNION ALL
        SELECT invoice_no, d.payment, avg(coalesce(
            (d.value_date - (m.invoiced_at - m.invoiced_at::DATE))::DATE - m.invoiced_at::DATE, 0
        ))
        FROM direct_report_unmatched_entries m JOIN kept_details d USING (invoice_no)
        GROUP BY invoice_no, d.src_row, d.payment
    )
    GROUP BY invoice_no
) t ON t.invoice_no = i.invoice_no
