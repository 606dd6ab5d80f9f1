-- What was outstanding on every calendar day.
-- uses: direct_report_detail
WITH spans AS (
    SELECT invoice_no, invoiced_at::DATE AS invoiced_on, paid_at::DATE AS paid_on, credit
    FROM direct_report_detail
    WHERE paid_at::DATE > invoiced_at::DATE
), calendar AS (
    SELECT unnest(
        generate_series(min(invoiced_on), max(paid_on), INTERVAL 1 DAY)
    )::DATE AS balance_date
    FROM spans
)
SELECT balance_date,
    coalesce(sum(credit) FILTER (invoiced_on = balance_date), 0) AS opened,
    coalesce(sum(credit) FILTER (paid_on = balance_date), 0) AS settled,
    coalesce(sum(credit) FILTER (paid_on > balance_date), 0) AS outstanding,
    count(DISTINCT invoice_no) FILTER (paid_on > balance_date) AS n_open_invoices
FROM calendar LEFT JOIN spans ON balance_date BETWEEN invoiced_on AND paid_on
GROUP BY balance_date
