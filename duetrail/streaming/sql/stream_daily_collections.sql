-- Credits and reversals per account and day.
SELECT account_name, paid_at::DATE AS paid_date, count(*) AS n_lines,
    coalesce(sum(credit) FILTER (credit > 0), 0) AS credited,
    coalesce(sum(credit) FILTER (credit < 0), 0) AS reversed, sum(credit) AS net_credit
FROM ledger
WHERE paid_at IS NOT NULL AND credit <> 0
GROUP BY ALL
