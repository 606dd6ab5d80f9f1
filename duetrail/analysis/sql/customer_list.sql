-- Customers numbered by their first invoice.
-- uses: direct_report
SELECT customer, min(invoice_no) AS first_invoice_no,
    row_number() OVER (ORDER BY min(invoice_no)) AS list_position
FROM direct_report
GROUP BY customer
