-- The payment references of matched links.
-- uses: ledger_links
SELECT DISTINCT payment_ref FROM ledger_links WHERE payment_ref IS NOT NULL
