-- Collections and weighted days by payment month.
-- uses: direct_report_detail
WITH months AS (
    SELECT date_trunc('month', paid_at)::DATE AS paid_month,
        count(DISTINCT invoice_no) AS n_invoices, sum(credit) AS collected,
        coalesce(sum(amount_days), 0) AS amount_days
    FROM direct_report_detail
    WHERE paid_at IS NOT NULL
    GROUP BY ALL
)
SELECT paid_month, n_invoices, collected,
    amount_days::DOUBLE / nullif(collected, 0) AS weighted_days,
    (
        SELECT sum(amount_days)::DOUBLE / nullif(sum(collected), 0) FROM months e
        WHERE date_diff('month', e.paid_month, m.paid_month) BETWEEN 0 AND 2
    ) AS trailing_days,
    (
        SELECT amount_days::DOUBLE / nullif(collected, 0) FROM months e
        WHERE date_diff('month', e.paid_month, m.paid_month) = 12
    ) AS year_before_days
FROM months m
