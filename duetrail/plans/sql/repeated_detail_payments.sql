-- Each detail payment once per link of its invoice that has no reference.
-- uses: detail_payments, direct_report_unmatched_entries
SELECT p.* FROM detail_payments p JOIN direct_report_unmatched_entries USING (invoice_no)
