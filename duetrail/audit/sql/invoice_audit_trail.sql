-- Every export row that an invoice's detail rests on, by role, with the sums of those detail rows.
-- uses: ledger_links, kept_ledger, kept_details
WITH unreferenced AS (
    SELECT * FROM ledger_links WHERE payment_ref IS NULL
), paths AS (
    SELECT invoice_no, invoiced_at, c.paid_at, c.credit, place || [c.src_row] AS used,
        'ledger' AS origin
    FROM ledger_links JOIN kept_ledger c USING (payment_ref)
    WHERE c.credit <> 0
    UNION ALL
    SELECT invoice_no, m.invoiced_at, d.value_date, d.payment, m.place || [d.src_row],
        'receipt_details'
    FROM unreferenced m JOIN kept_details d USING (invoice_no) JOIN unreferenced USING (invoice_no)
    WHERE d.payment IS NOT NULL
), uses AS (
    SELECT invoice_no, credit::DECIMAL(38, 2) AS credit, unnest(used) AS src_row,
        (paid_at - (invoiced_at - invoiced_at::DATE))::DATE - invoiced_at::DATE AS days,
        unnest(['receipt', 'entry', 'application', 'entry_line', 'credit']) AS role,
        unnest(['receipts', 'receivables', 'applications', 'ledger', origin]) AS source
    FROM paths
), export_rows AS (
    SELECT 'receipts' AS source, src_row, exported_on FROM receipts
    UNION ALL SELECT 'receivables', src_row, exported_on FROM receivables
    UNION ALL SELECT 'applications', src_row, exported_on FROM applications
    UNION ALL SELECT 'ledger', src_row, exported_on FROM ledger
    UNION ALL SELECT 'receipt_details', src_row, exported_on FROM receipt_details
)
SELECT invoice_no, role, source, src_row, exported_on, count(*) AS times_used,
    sum(credit) AS credit, coalesce(sum(days * credit), 0) AS amount_days
FROM uses JOIN export_rows USING (source, src_row)
GROUP BY ALL
