-- The passing invoices of named customers.
-- uses: passing_invoices
SELECT * EXCLUDE (is_named) FROM passing_invoices WHERE is_named
