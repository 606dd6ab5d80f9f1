-- Collections by account and month, with subtotals.
-- uses: direct_report_detail
SELECT
    ['account_month', 'account', 'month', 'all'][grouping(account_name, paid_month) + 1] AS grain,
    account_name, paid_month, count(DISTINCT invoice_no) AS n_invoices, sum(credit) AS collected,
    coalesce(sum(credit) FILTER (credit < 0), 0) AS reversed,
    coalesce(sum(amount_days), 0)::DOUBLE / nullif(sum(credit), 0) AS weighted_days
FROM (SELECT *, date_trunc('month', paid_at)::DATE AS paid_month FROM direct_report_detail)
WHERE credit IS NOT NULL
GROUP BY CUBE (account_name, paid_month)
HAVING count(*) > 0
