-- Receipts with their journal entries.
-- uses: kept_receipts, kept_receivables
SELECT customer, internal_id, receipt_no, payment, entry_id
FROM kept_receipts LEFT JOIN kept_receivables USING (receipt_no)
