-- The applications that have a receipt number.
-- uses: prepare_sources
SELECT t.*, k.receipt_no, k.invoice_no
FROM applications t JOIN prepare_sources k USING (src_row)
WHERE k.source = 'applications' AND k.kept
