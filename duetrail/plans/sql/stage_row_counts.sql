-- Rows before and after each link.
-- uses: kept_receipts, attach_entries, receipt_links
SELECT 'receipts' AS stage, count(*) AS n_rows FROM kept_receipts
UNION ALL SELECT 'with_entries', count(*) FROM attach_entries
UNION ALL SELECT 'with_invoices', count(*) FROM receipt_links
