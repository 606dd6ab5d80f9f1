-- Amount-days over the invoice's first payment.
-- uses: invoice_rollup
SELECT customer, receipt_no, first_payment AS payment, entry_id, invoice_no, payment_ref,
    amount_days::DOUBLE / nullif(first_payment, 0)::DOUBLE AS days_outstanding
FROM invoice_rollup
