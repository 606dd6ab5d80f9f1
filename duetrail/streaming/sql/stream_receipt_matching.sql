-- Receipts with the applications exported at most 28 days from them.
-- uses: kept_receipts, kept_applications
SELECT r.src_row AS receipt_row, a.src_row AS application_row, r.receipt_no, r.customer, r.payment,
    a.invoice_no, (a.exported_on - r.exported_on)::INTEGER AS wait_days
FROM kept_receipts r
LEFT JOIN kept_applications a
    ON a.receipt_no = r.receipt_no
    AND a.invoice_no IS NOT NULL
    AND abs(a.exported_on - r.exported_on) <= 28
