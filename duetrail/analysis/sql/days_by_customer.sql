-- Mean days per named customer.
-- uses: direct_report
SELECT customer, count(*) AS n_invoices, avg(days_outstanding) AS mean_days
FROM direct_report
WHERE customer IS NOT NULL AND days_outstanding IS NOT NULL
GROUP BY customer
