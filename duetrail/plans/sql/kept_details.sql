-- The receipt details that have a number, which is the receipt's internal id.
-- uses: prepare_sources
SELECT t.*, k.invoice_no, try_cast(k.receipt_no AS BIGINT) AS internal_id
FROM receipt_details t JOIN prepare_sources k USING (src_row)
WHERE k.source = 'receipt_details' AND k.kept
