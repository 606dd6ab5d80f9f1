-- Counts per export and column.
-- uses: export_cells
SELECT source, exported_on::DATE AS exported_on, column_name, count(*) AS n_rows,
    count(*) - count(cell) AS n_null, count(DISTINCT cell) AS n_distinct,
    max(length(cell)::INTEGER) FILTER (column_name IN (
        'receipt_label', 'invoice_label', 'customer', 'entry_id', 'account_name', 'payment_ref'
    )) AS max_length
FROM export_cells
GROUP BY ALL
