-- The first of the report's tables that each receipt reaches.
-- uses: receipt_payments, match_receipts, direct_report_detail, recover_entries, recover_invoices
SELECT p.*,
    (SELECT count(DISTINCT invoice_no) FROM match_receipts m WHERE m.receipt_no = p.receipt_no)
        AS n_invoices,
    CASE
        WHEN receipt_no IN (SELECT receipt_no FROM direct_report_detail WHERE credit IS NOT NULL)
            THEN 'traced'
        WHEN receipt_no IN (SELECT receipt_no FROM recover_entries) THEN 'recovered'
        WHEN receipt_no IN (SELECT receipt_no FROM direct_report_unmatched_entries)
            THEN 'entry_unmatched'
        WHEN receipt_no IN (SELECT receipt_no FROM match_receipts) THEN 'uncredited'
        WHEN receipt_no IN (
            SELECT receipt_no FROM kept_receipts SEMI JOIN recover_invoices USING (internal_id)
        ) THEN 'invoice_in_details'
        ELSE 'no_invoice'
    END AS outcome
FROM receipt_payments p
