-- Every value of every export as text, with its row and column.
SELECT 'receipts' AS source, * FROM (SELECT COLUMNS(*)::VARCHAR FROM receipts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (receipt_label, customer, internal_id, payment))
UNION ALL SELECT 'applications', * FROM (SELECT COLUMNS(*)::VARCHAR FROM applications)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (receipt_label, invoice_label, invoiced_at))
UNION ALL SELECT 'receivables', * FROM (SELECT COLUMNS(*)::VARCHAR FROM receivables)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (receipt_label, entry_id))
UNION ALL SELECT 'ledger', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ledger)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (entry_id, account_name, payment_ref, paid_at, credit)
    )
UNION ALL SELECT 'receipt_details', * FROM (SELECT COLUMNS(*)::VARCHAR FROM receipt_details)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (receipt_label, invoice_label, document_date, value_date, payment)
    )
