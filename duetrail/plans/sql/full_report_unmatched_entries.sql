-- The repeated detail payments that have no amount.
-- uses: repeated_detail_payments
SELECT * EXCLUDE (place) FROM repeated_detail_payments WHERE credit IS NULL
