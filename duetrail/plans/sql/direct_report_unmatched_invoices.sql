-- The links that name no invoice.
-- uses: receipt_links
SELECT * EXCLUDE (place) FROM receipt_links WHERE invoice_no IS NULL
