-- The receivables lines that have a receipt number.
-- uses: prepare_sources
SELECT src_row, receipt_no, entry_id
FROM prepare_sources
WHERE source = 'receivables' AND kept
