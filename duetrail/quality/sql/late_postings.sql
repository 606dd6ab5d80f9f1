-- Ledger lines exported more than a week after their date.
SELECT account_name, date_trunc('month', paid_at)::DATE AS paid_month, count(*) AS n_lines,
    count(*) FILTER (delay > 7) AS n_late,
    coalesce(sum(credit) FILTER (delay > 7), 0) AS late_credit, max(delay)::INTEGER AS max_delay
FROM (SELECT *, exported_on - paid_at::DATE AS delay FROM ledger WHERE paid_at IS NOT NULL)
GROUP BY ALL
