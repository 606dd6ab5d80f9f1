-- The indicator that the batch job saves.
-- uses: invoice_indicator
SELECT * FROM invoice_indicator
