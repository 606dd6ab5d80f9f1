-- Cumulative collections of each invoice month.
-- uses: direct_report_detail
WITH observed AS (
    SELECT date_trunc('month', invoiced_at)::DATE AS invoice_month,
        greatest(date_diff('month', invoiced_at, paid_at), 0) AS months_after, sum(credit) AS credit
    FROM direct_report_detail
    WHERE days_to_collect IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT invoice_month, unnest(generate_series(0, max(months_after))) AS months_after
    FROM observed
    GROUP BY invoice_month
)
SELECT invoice_month, months_after::INTEGER AS months_after, coalesce(credit, 0) AS collected,
    sum(coalesce(credit, 0)) OVER (PARTITION BY invoice_month ORDER BY months_after) AS cumulative,
    cumulative::DOUBLE
        / nullif(sum(credit) OVER (PARTITION BY invoice_month), 0) AS cumulative_share
FROM grid LEFT JOIN observed USING (invoice_month, months_after)
