-- Days outstanding per invoice from ledger credits alone.
-- uses: invoice_rollup
SELECT customer, receipt_no, invoice_total, payment, entry_id, invoice_no, payment_ref,
    days_outstanding, payment_gap
FROM invoice_rollup
