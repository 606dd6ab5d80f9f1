-- The full report against the direct one.
-- uses: full_report, direct_report
SELECT invoice_no,
    CASE
        WHEN d.invoice_total IS NULL THEN 'only_full'
        WHEN f.invoice_total IS NULL THEN 'only_direct'
        WHEN f.invoice_total = d.invoice_total
            AND coalesce(abs(f.days_outstanding - d.days_outstanding) < 1e-6, true) THEN 'same'
        ELSE 'changed'
    END AS status,
    f.invoice_total AS full_total, d.invoice_total AS direct_total,
    coalesce(f.invoice_total, 0) - coalesce(d.invoice_total, 0) AS total_change,
    f.days_outstanding AS full_days, d.days_outstanding AS direct_days
FROM full_report f FULL JOIN direct_report d USING (invoice_no)
