-- Mean days per selection and customer.
-- uses: passing_invoices
SELECT selection_id, customer, count(*) AS n_invoices, avg(days_outstanding) AS mean_days
FROM passing_invoices
WHERE customer IS NOT NULL
GROUP BY ALL
