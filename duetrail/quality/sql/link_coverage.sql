-- Keys and pairs on both sides of each link.
-- uses: kept_receipts, kept_applications, kept_receivables, kept_ledger, kept_details
WITH ends(link, key_value, on_left, on_right) AS (
    SELECT 'receipt_entry', receipt_no, 1, 0 FROM kept_receipts
    UNION ALL SELECT 'receipt_entry', receipt_no, 0, 1 FROM kept_receivables
    UNION ALL SELECT 'receipt_invoice', receipt_no, 1, 0 FROM kept_receipts
    UNION ALL SELECT 'receipt_invoice', receipt_no, 0, 1 FROM kept_applications
    UNION ALL SELECT 'entry_ledger', entry_id, 1, 0 FROM kept_receivables
    UNION ALL SELECT 'entry_ledger', entry_id, 0, 1 FROM kept_ledger
    UNION ALL SELECT 'reference_credit', payment_ref, 1, 0 FROM kept_ledger
    UNION ALL SELECT 'reference_credit', payment_ref, 0, 1 FROM kept_ledger WHERE credit IS NOT NULL
    UNION ALL SELECT 'invoice_detail', invoice_no, 1, 0 FROM kept_applications
    UNION ALL SELECT 'invoice_detail', invoice_no, 0, 1 FROM kept_details
    UNION ALL SELECT unnest([
        'receipt_entry', 'receipt_invoice', 'entry_ledger', 'reference_credit', 'invoice_detail'
    ]), NULL, 0, 0
), per_key AS (
    SELECT link, key_value, sum(on_left) AS n_left,
        CASE WHEN key_value IS NULL THEN 0 ELSE sum(on_right) END AS n_right
    FROM ends
    GROUP BY link, key_value
)
SELECT link, count(key_value) FILTER (n_left > 0) AS left_keys,
    count(*) FILTER (n_right > 0) AS right_keys,
    count(*) FILTER (n_left > 0 AND n_right > 0) AS shared_keys,
    (sum(n_left) FILTER (n_right = 0))::BIGINT AS left_unmatched_rows,
    sum(n_left * n_right)::BIGINT AS n_pairs, max(n_left * n_right)::BIGINT AS max_pairs
FROM per_key
GROUP BY link
