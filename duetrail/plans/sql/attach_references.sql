-- Matched links with the account and payment reference of each line of their entry.
-- uses: ledger_links
SELECT * EXCLUDE (place) FROM ledger_links
