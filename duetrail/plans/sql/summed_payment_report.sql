-- The direct days, with payments summed over the detail rows.
-- uses: invoice_rollup
SELECT customer, receipt_no, invoice_total AS credit, traced_payments AS payment, entry_id,
    invoice_no, payment_ref, days_outstanding, traced_payments - invoice_total AS payment_gap
FROM invoice_rollup
