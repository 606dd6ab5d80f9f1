-- Totals of each invoice's traced credits.
-- uses: direct_report_detail
SELECT invoice_no, count(*) AS n_credits, sum(credit) AS invoice_total,
    coalesce(sum(amount_days), 0)::DOUBLE / nullif(sum(credit), 0) AS days_outstanding,
    max(paid_at) AS last_paid_at
FROM direct_report_detail
WHERE credit IS NOT NULL
GROUP BY invoice_no
