-- The looked-up receipts that still have no invoice.
-- uses: repeated_detail_invoices
SELECT * FROM repeated_detail_invoices WHERE invoice_no IS NULL
