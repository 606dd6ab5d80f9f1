-- Customers by amount collected, with quantiles of their days.
-- uses: invoice_rollup
SELECT *, row_number() OVER by_size AS size_rank,
    (sum(collected) OVER by_size)::DOUBLE / nullif(sum(collected) OVER (), 0) AS cumulative_share
FROM (
    SELECT customer, count(*) AS n_invoices, sum(invoice_total) AS collected,
        (sum(amount_days) FILTER (invoice_total <> 0))::DOUBLE
            / nullif(sum(invoice_total), 0) AS weighted_days,
        quantile_cont(days_outstanding, 0.5) AS median_days,
        quantile_cont(days_outstanding, 0.9) AS p90_days
    FROM invoice_rollup
    WHERE customer IS NOT NULL
    GROUP BY customer
)
WINDOW by_size AS (ORDER BY collected DESC, customer)
