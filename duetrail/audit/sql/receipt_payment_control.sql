-- Each receipt's payment against its credits.
-- uses: receipt_payments, receipt_references
SELECT *, payment - credited AS payment_gap,
    CASE
        WHEN payment IS NULL THEN 'no_payment'
        WHEN n_credits = 0 THEN 'no_credit'
        WHEN payment = credited THEN 'balanced'
        WHEN payment > credited THEN 'short'
        ELSE 'over'
    END AS status
FROM (
    SELECT receipt_no, customer, payment, count(DISTINCT r.payment_ref) AS n_references,
        count(l.src_row) AS n_credits, coalesce(sum(l.credit), 0) AS credited
    FROM receipt_payments
    LEFT JOIN receipt_references r USING (receipt_no)
    LEFT JOIN kept_ledger l ON l.payment_ref = r.payment_ref AND l.credit <> 0
    GROUP BY ALL
)
