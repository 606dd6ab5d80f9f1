-- Headline figures of the direct report.
-- uses: direct_report
SELECT avg(days_outstanding) AS mean_days, count(DISTINCT customer) AS n_customers,
    count(*) AS n_invoices, min(days_outstanding) AS min_days, max(days_outstanding) AS max_days,
    mean_days::VARCHAR::DECIMAL(38, 2)::VARCHAR AS mean_days_text
FROM direct_report
