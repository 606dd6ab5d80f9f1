-- Each looked-up receipt once per application of its invoice; null invoices match each other.
-- uses: attach_detail_invoices, kept_applications
SELECT f.*
FROM attach_detail_invoices f
LEFT JOIN kept_applications a ON a.invoice_no IS NOT DISTINCT FROM f.invoice_no
