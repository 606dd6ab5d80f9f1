-- The receipts rows that have a receipt number.
-- uses: prepare_sources
SELECT t.*, k.receipt_no
FROM receipts t JOIN prepare_sources k USING (src_row)
WHERE k.source = 'receipts' AND k.kept
