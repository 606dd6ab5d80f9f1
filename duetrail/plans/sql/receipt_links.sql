-- Receipts with their entries and applications, and the source rows that order them.
-- uses: kept_receipts, kept_receivables, kept_applications
SELECT customer, internal_id, receipt_no, payment, entry_id, invoice_no, invoiced_at,
    [r.src_row, v.src_row, a.src_row] AS place
FROM kept_receipts r
LEFT JOIN kept_receivables v USING (receipt_no)
LEFT JOIN kept_applications a USING (receipt_no)
