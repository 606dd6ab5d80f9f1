-- The receipt details against the direct report.
-- uses: kept_details, direct_report
SELECT invoice_no, details_total, invoice_total AS ledger_total,
    details_days, days_outstanding AS ledger_days,
    CASE
        WHEN invoice_total IS NULL THEN 'only_details'
        WHEN details_total IS NULL THEN 'only_ledger'
        WHEN details_total = invoice_total THEN 'agreed'
        ELSE 'differs'
    END AS status
FROM (
    SELECT invoice_no, sum(payment) AS details_total,
        coalesce(sum(
            payment::DECIMAL(38, 2)
            * ((value_date - (document_date - document_date::DATE))::DATE - document_date::DATE)
        ), 0)::DOUBLE / nullif(sum(payment), 0) AS details_days
    FROM kept_details
    WHERE invoice_no IS NOT NULL AND payment IS NOT NULL
    GROUP BY invoice_no
)
FULL JOIN direct_report USING (invoice_no)
