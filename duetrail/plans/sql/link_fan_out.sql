-- The rows that arrive at each link with each key, its partners there, and the rows they make.
-- uses: attach_entries, match_receipts, ledger_links, traced_credits, detail_payments
-- uses: attach_detail_invoices, repeated_detail_payments, repeated_detail_invoices
WITH arriving (link, key) AS (
    SELECT 'entries', receipt_no FROM kept_receipts
    UNION ALL SELECT 'invoices', receipt_no FROM attach_entries
    UNION ALL SELECT 'references', entry_id FROM match_receipts
    UNION ALL SELECT 'credits', payment_ref FROM ledger_links WHERE payment_ref IS NOT NULL
    UNION ALL SELECT 'detail_payments', invoice_no FROM ledger_links WHERE payment_ref IS NULL
    UNION ALL SELECT 'repeated_payments', invoice_no FROM detail_payments
    UNION ALL SELECT 'detail_invoices', internal_id::VARCHAR FROM direct_report_unmatched_invoices
    UNION ALL SELECT 'repeated_invoices', invoice_no FROM attach_detail_invoices
), partners (link, key) AS (
    SELECT 'entries', receipt_no FROM kept_receivables
    UNION ALL SELECT 'invoices', receipt_no FROM kept_applications
    UNION ALL SELECT 'references', entry_id FROM kept_ledger WHERE entry_id IS NOT NULL
    UNION ALL SELECT 'credits', payment_ref FROM kept_ledger WHERE credit <> 0
    UNION ALL SELECT 'credits', payment_ref FROM kept_ledger GROUP BY 2 HAVING count(credit) = 0
    UNION ALL SELECT 'detail_payments', invoice_no FROM kept_details
    UNION ALL SELECT 'repeated_payments', invoice_no FROM ledger_links WHERE payment_ref IS NULL
    UNION ALL SELECT 'detail_invoices', internal_id::VARCHAR FROM kept_details
        WHERE internal_id IS NOT NULL
    UNION ALL SELECT 'repeated_invoices', invoice_no FROM kept_applications
), made (link, key) AS (
    SELECT 'entries', receipt_no FROM attach_entries
    UNION ALL SELECT 'invoices', receipt_no FROM receipt_links
    UNION ALL SELECT 'references', entry_id FROM ledger_links
    UNION ALL SELECT 'credits', payment_ref FROM traced_credits
    UNION ALL SELECT 'detail_payments', invoice_no FROM detail_payments
    UNION ALL SELECT 'repeated_payments', invoice_no FROM repeated_detail_payments
    UNION ALL SELECT 'detail_invoices', internal_id::VARCHAR FROM attach_detail_invoices
    UNION ALL SELECT 'repeated_invoices', invoice_no FROM repeated_detail_invoices
)
SELECT link, key, count_if(side = 'left')::DOUBLE AS left_rows,
    count_if(side = 'right')::DOUBLE AS right_rows, count_if(side = 'made')::DOUBLE AS n_rows
FROM (
    SELECT *, 'left' AS side FROM arriving
    UNION ALL SELECT *, 'right' FROM partners
    UNION ALL SELECT *, 'made' FROM made
)
GROUP BY link, key
HAVING left_rows > 0
