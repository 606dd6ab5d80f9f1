-- Each customer's five slowest invoices.
-- uses: direct_report
SELECT customer,
    (row_number() OVER (
        PARTITION BY customer
        ORDER BY round(days_outstanding, 6) DESC, invoice_total DESC, invoice_no
    ))::INTEGER AS slow_rank,
    invoice_no, invoice_total, days_outstanding,
    avg(days_outstanding) OVER (PARTITION BY customer) AS customer_mean_days
FROM direct_report
WHERE customer IS NOT NULL AND invoice_total > 0
QUALIFY slow_rank <= 5
