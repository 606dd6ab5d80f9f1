-- Sums and first values of the traced credits, per invoice. arg_min skips null values.
-- uses: traced_credits, receipt_payments
SELECT i.invoice_no, i.customer, i.receipt_no, p.payment,
    i.* EXCLUDE (invoice_no, customer, receipt_no),
    i.amount_days::DOUBLE / nullif(i.invoice_total, 0)::DOUBLE AS days_outstanding,
    p.payment - i.invoice_total AS payment_gap
FROM (
    SELECT invoice_no,
        arg_min(customer, place) AS customer,
        arg_min(receipt_no, place) AS receipt_no,
        arg_min(payment, place) AS first_payment,
        arg_min(entry_id, place) AS entry_id,
        arg_min(payment_ref, place) AS payment_ref,
        min(invoiced_at) AS invoiced_at,
        count(*) AS n_rows,
        coalesce(sum(credit) FILTER (credit < 0), 0) AS reversed,
        coalesce(sum(payment), 0) AS traced_payments,
        coalesce(sum(credit), 0) AS invoice_total,
        coalesce(sum(amount_days), 0) AS amount_days
    FROM traced_credits
    GROUP BY invoice_no
) i
JOIN receipt_payments p ON p.receipt_no = i.receipt_no
