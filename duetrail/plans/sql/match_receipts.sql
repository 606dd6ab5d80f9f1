-- The links that name an invoice.
-- uses: receipt_links
SELECT * EXCLUDE (place) FROM receipt_links WHERE invoice_no IS NOT NULL
