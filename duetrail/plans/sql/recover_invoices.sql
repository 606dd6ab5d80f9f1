-- The looked-up receipts for which the details name an invoice.
-- uses: repeated_detail_invoices
SELECT * FROM repeated_detail_invoices WHERE invoice_no IS NOT NULL
