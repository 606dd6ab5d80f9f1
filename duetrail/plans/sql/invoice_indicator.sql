-- Days outstanding per invoice from recovered and traced credits. arg_min skips null values.
-- uses: all_credits, receipt_payments
SELECT i.customer, i.receipt_no, i.invoice_total, p.payment, i.entry_id, i.invoice_no,
    i.payment_ref,
    i.amount_days::DOUBLE / nullif(i.invoice_total, 0)::DOUBLE AS days_outstanding,
    p.payment - i.invoice_total AS payment_gap
FROM (
    SELECT invoice_no,
        arg_min(customer, place) AS customer,
        arg_min(receipt_no, place) AS receipt_no,
        arg_min(entry_id, place) AS entry_id,
        arg_min(payment_ref, place) AS payment_ref,
        sum(credit) AS invoice_total,
        coalesce(sum(amount_days), 0) AS amount_days
    FROM all_credits
    GROUP BY invoice_no
) i
JOIN receipt_payments p ON p.receipt_no = i.receipt_no
