-- The ledger lines whose payment reference is in use.
-- uses: kept_ledger, distinct_references
SELECT * EXCLUDE (exported_on) FROM kept_ledger SEMI JOIN distinct_references USING (payment_ref)
