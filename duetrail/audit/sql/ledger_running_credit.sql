-- Running credit per account and per reference.
SELECT src_row, account_name, payment_ref, paid_at, credit,
    sum(coalesce(credit, 0))
        OVER (PARTITION BY account_name ORDER BY paid_at NULLS LAST, src_row) AS account_running,
    CASE WHEN payment_ref IS NOT NULL THEN
        sum(coalesce(credit, 0))
            OVER (PARTITION BY payment_ref ORDER BY paid_at NULLS LAST, src_row)
    END AS reference_running
FROM ledger
