-- Credits that were open at each month end, by age.
-- uses: direct_report_detail
SELECT customer, month_end,
    coalesce(sum(credit) FILTER (month_end - invoiced_on <= 30), 0) AS age_0_30,
    coalesce(sum(credit) FILTER (month_end - invoiced_on BETWEEN 31 AND 60), 0) AS age_31_60,
    coalesce(sum(credit) FILTER (month_end - invoiced_on BETWEEN 61 AND 90), 0) AS age_61_90,
    coalesce(sum(credit) FILTER (month_end - invoiced_on > 90), 0) AS age_over_90,
    sum(credit) AS outstanding, count(DISTINCT invoice_no) AS n_invoices
FROM (
    SELECT *, invoiced_at::DATE AS invoiced_on,
        last_day(unnest(
            generate_series(date_trunc('month', invoiced_at), paid_at, INTERVAL 1 MONTH)
        )) AS month_end
    FROM direct_report_detail
)
WHERE paid_at::DATE > month_end
GROUP BY ALL
