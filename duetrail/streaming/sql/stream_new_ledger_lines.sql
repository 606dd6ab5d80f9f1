-- Distinct ledger lines with their first export.
-- uses: kept_ledger
SELECT entry_id, account_name, payment_ref, paid_at, credit, min(exported_on) AS first_exported_on
FROM kept_ledger
GROUP BY ALL
