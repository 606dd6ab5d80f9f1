-- The distinct payment references on the ledger lines of each receipt's entries.
-- uses: kept_receivables, kept_ledger
SELECT DISTINCT receipt_no, payment_ref
FROM kept_receivables JOIN kept_ledger USING (entry_id)
WHERE payment_ref IS NOT NULL
