-- Quarters at least 15 days slower than the one before.
-- uses: direct_report_detail
WITH quarters AS (
    SELECT customer, date_trunc('quarter', paid_at)::DATE AS paid_quarter,
        sum(amount_days)::DOUBLE / sum(credit) AS weighted_days, sum(credit) AS collected
    FROM direct_report_detail
    WHERE credit > 0 AND days_to_collect IS NOT NULL
    GROUP BY ALL
)
SELECT q.customer, q.paid_quarter, q.weighted_days, p.weighted_days AS previous_days,
    q.collected, p.collected AS previous_collected
FROM quarters q
JOIN quarters p ON p.customer = q.customer AND p.paid_quarter + INTERVAL 3 MONTH = q.paid_quarter
WHERE round(q.weighted_days - p.weighted_days, 6) >= 15
