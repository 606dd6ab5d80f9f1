-- Receipts without an invoice, with the details of their internal id.
-- uses: direct_report_unmatched_invoices, kept_details
SELECT u.internal_id, u.customer, u.payment,
    d.internal_id AS receipt_no, d.document_date, d.value_date, d.invoice_no
FROM direct_report_unmatched_invoices u
LEFT JOIN kept_details d ON d.internal_id = u.internal_id
