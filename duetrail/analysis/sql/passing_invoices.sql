-- Each selection with the invoices that pass it, and whether it names their customer.
-- uses: direct_report
SELECT s.selection_id, r.*, coalesce(len(s.customers), 0) > 0 AS is_named
FROM selections s JOIN direct_report r
    ON (coalesce(len(s.customers), 0) = 0 OR list_contains(s.customers, r.customer))
    AND (s.min_days IS NULL OR isnan(s.min_days) OR round(r.days_outstanding, 6) >= s.min_days)
    AND (s.max_days IS NULL OR isnan(s.max_days) OR round(r.days_outstanding, 6) <= s.max_days)
WHERE r.days_outstanding IS NOT NULL
