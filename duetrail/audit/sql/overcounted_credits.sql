-- Ledger lines behind two or more detail rows.
-- uses: traced_credits
SELECT credit_row AS src_row, payment_ref, credit, count(*) AS times_counted,
    count(DISTINCT invoice_no) AS n_invoices, count(DISTINCT receipt_no) AS n_receipts,
    sum(credit) - credit AS excess
FROM traced_credits
WHERE credit IS NOT NULL
GROUP BY credit_row, payment_ref, credit
HAVING count(*) > 1
