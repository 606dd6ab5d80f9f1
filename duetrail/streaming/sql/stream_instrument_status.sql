-- Each payment reference by its last movement.
SELECT payment_ref,
    CASE WHEN m.credit IS NULL THEN 'pending' WHEN m.credit < 0 THEN 'reversed' ELSE 'collected' END
        AS status,
    n_lines, net_credit, first_seen_at, m.paid_at AS last_moved_at
FROM (
    SELECT payment_ref, count(*) AS n_lines, coalesce(sum(credit), 0) AS net_credit,
        min(paid_at) AS first_seen_at
    FROM ledger
    WHERE payment_ref IS NOT NULL
    GROUP BY payment_ref
)
LEFT JOIN (
    SELECT * FROM ledger
    WHERE credit <> 0
    QUALIFY row_number()
        OVER (PARTITION BY payment_ref ORDER BY paid_at DESC NULLS LAST, src_row DESC) = 1
) m USING (payment_ref)
