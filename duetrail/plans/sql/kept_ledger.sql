-- The ledger with clean entry ids.
-- uses: prepare_sources
SELECT t.* REPLACE (k.entry_id AS entry_id)
FROM ledger t JOIN prepare_sources k USING (src_row)
WHERE k.source = 'ledger'
