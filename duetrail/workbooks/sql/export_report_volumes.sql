-- The index of the full report in volumes of 10,000 rows. An invoice stays whole if it can.
-- uses: full_report, full_report_detail
-- uses: full_report_unmatched_entries, full_report_unmatched_invoices
WITH sheet_rows (sheet, invoice_no) AS (
    SELECT 0, invoice_no FROM full_report
    UNION ALL SELECT 1, invoice_no FROM full_report_detail
    UNION ALL SELECT 2, invoice_no FROM full_report_unmatched_entries
    UNION ALL SELECT 3, invoice_no FROM full_report_unmatched_invoices
), placed AS (
    SELECT *, if(
        count(*) OVER (PARTITION BY invoice_no) <= 10000,
        rank() OVER (ORDER BY invoice_no NULLS LAST),
        row_number() OVER (ORDER BY invoice_no NULLS LAST, sheet)
    ) AS place
    FROM sheet_rows
)
SELECT (place - 1) // 10000 + 1 AS volume_no,
    min(invoice_no) AS first_invoice, max(invoice_no) AS last_invoice,
    count(*) FILTER (sheet = 0) AS indicator_rows, count(*) FILTER (sheet = 1) AS detail_rows,
    count(*) FILTER (sheet = 2) AS unmatched_entry_rows,
    count(*) FILTER (sheet = 3) AS unmatched_invoice_rows,
    printf('report-%08d.xlsx', volume_no) AS file_name
FROM placed
GROUP BY volume_no
