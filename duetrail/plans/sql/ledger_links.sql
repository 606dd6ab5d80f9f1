-- Matched links with every ledger line of their entry.
-- uses: receipt_links, kept_ledger
SELECT m.* EXCLUDE (place), l.account_name, l.payment_ref, m.place || [l.src_row] AS place
FROM receipt_links m LEFT JOIN kept_ledger l USING (entry_id)
WHERE m.invoice_no IS NOT NULL
