-- The recovered entries, with the invoice's time in whole seconds, as the workbooks have it.
-- uses: recover_entries
SELECT * REPLACE (date_trunc('second', invoiced_at) AS invoiced_at) FROM recover_entries
