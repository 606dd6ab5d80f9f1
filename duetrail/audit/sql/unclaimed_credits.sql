-- Ledger credits behind no detail row.
-- uses: traced_credits, receipt_references
SELECT l.* EXCLUDE (exported_on),
    CASE
        WHEN payment_ref IS NULL THEN 'no_reference'
        WHEN payment_ref NOT IN (SELECT payment_ref FROM receipt_references) THEN 'no_receivable'
        WHEN payment_ref NOT IN (
            SELECT payment_ref FROM receipt_references SEMI JOIN kept_receipts USING (receipt_no)
        ) THEN 'no_receipt'
        ELSE 'no_invoice'
    END AS reason
FROM kept_ledger l ANTI JOIN traced_credits t ON t.credit_row = l.src_row
WHERE l.credit <> 0
