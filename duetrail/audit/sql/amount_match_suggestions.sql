-- The earliest unclaimed credit of each uncredited receipt's amount, within 180 days.
-- uses: receipt_payment_control, unclaimed_credits
WITH uncredited AS MATERIALIZED (
    SELECT receipt_no, payment, max(invoiced_at) AS invoiced_at
    FROM receipt_payment_control JOIN kept_applications USING (receipt_no)
    WHERE status = 'no_credit' AND payment > 0
    GROUP BY ALL
)
SELECT r.*, c.src_row AS ledger_row, c.payment_ref, c.paid_at,
    count(*) OVER (PARTITION BY receipt_no) AS n_candidates
FROM uncredited r
JOIN unclaimed_credits c
    ON c.credit = r.payment AND c.paid_at BETWEEN r.invoiced_at AND r.invoiced_at + INTERVAL 180 DAY
QUALIFY row_number() OVER (PARTITION BY receipt_no ORDER BY c.paid_at, c.src_row) = 1
