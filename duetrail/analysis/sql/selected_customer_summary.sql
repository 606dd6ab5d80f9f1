-- Figures for every name that a selection holds.
-- uses: selected_customer_invoices
SELECT *,
    CASE WHEN collected < 0 THEN '-' ELSE '' END
        || format('{:,}', trunc(abs(collected))::HUGEINT)
        || right(collected::VARCHAR, 3) AS collected_text,
    mean_days::VARCHAR::DECIMAL(38, 2)::VARCHAR AS mean_days_text
FROM (
    SELECT selection_id, customer, avg(days_outstanding) AS mean_days,
        count(invoice_no) AS n_invoices, coalesce(sum(invoice_total), 0) AS collected
    FROM (SELECT DISTINCT selection_id, unnest(customers) AS customer FROM selections)
    LEFT JOIN selected_customer_invoices USING (selection_id, customer)
    WHERE customer IS NOT NULL
    GROUP BY ALL
)
