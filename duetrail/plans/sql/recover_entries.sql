-- The repeated detail payments that have an amount.
-- uses: repeated_detail_payments
SELECT * EXCLUDE (place) FROM repeated_detail_payments WHERE credit IS NOT NULL
