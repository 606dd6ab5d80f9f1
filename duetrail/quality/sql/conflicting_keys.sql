-- Keys with two or more distinct values.
-- uses: match_receipts, direct_report_detail
WITH observed(kind, key_value, seen) AS (
    SELECT 'receipt_payment', receipt_no, payment::VARCHAR FROM kept_receipts
    UNION ALL SELECT 'receipt_customer', receipt_no, customer FROM kept_receipts
    UNION ALL SELECT 'invoice_date', invoice_no, invoiced_at::VARCHAR FROM kept_applications
    UNION ALL SELECT 'invoice_customer', invoice_no, customer FROM match_receipts
    UNION ALL SELECT 'reference_customer', payment_ref, customer FROM direct_report_detail
)
SELECT kind, key_value, count(DISTINCT seen) AS n_values, count(*) AS n_rows
FROM observed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING n_values > 1
