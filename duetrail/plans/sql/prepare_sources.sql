-- Every export row with its derived keys.
SELECT *, source = 'ledger' OR receipt_no IS NOT NULL AS kept
FROM (
    SELECT source, src_row,
        nullif(regexp_extract(
            receipt_label, 'REC[\t-\r\x{85}\p{Z}]*-?[\t-\r\x{85}\p{Z}]*(\p{Nd}+)', 1
        ), '') AS receipt_no,
        substr(invoice_label, 3, 20) AS invoice_no,
        nullif(regexp_replace(entry_id, '^([0-9]+)\.0$', '\1'), '') AS entry_id
    FROM (
        SELECT 'receipts' AS source, * FROM receipts
        UNION ALL BY NAME SELECT 'applications' AS source, * FROM applications
        UNION ALL BY NAME SELECT 'receivables' AS source, * FROM receivables
        UNION ALL BY NAME SELECT 'ledger' AS source, * FROM ledger
        UNION ALL BY NAME SELECT 'receipt_details' AS source, * FROM receipt_details
    )
)
