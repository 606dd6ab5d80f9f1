-- The rows of each listing of both reports.
-- uses: direct_report_detail, full_report_detail
-- uses: full_report_unmatched_entries, full_report_unmatched_invoices
SELECT 'direct' AS report, 'detail' AS listing, count(*) AS n_rows FROM direct_report_detail
UNION ALL SELECT 'direct', 'unmatched_entries', count(*) FROM direct_report_unmatched_entries
UNION ALL SELECT 'direct', 'unmatched_invoices', count(*) FROM direct_report_unmatched_invoices
UNION ALL SELECT 'full', 'detail', count(*) FROM full_report_detail
UNION ALL SELECT 'full', 'unmatched_entries', count(*) FROM full_report_unmatched_entries
UNION ALL SELECT 'full', 'unmatched_invoices', count(*) FROM full_report_unmatched_invoices
