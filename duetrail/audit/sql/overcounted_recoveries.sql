-- What recovery adds to each invoice, against its details counted once.
-- uses: recover_entries
SELECT invoice_no, details_total, n_links, n_recovered // n_payments AS times_counted,
    recovered_total - details_total AS excess
FROM (
    SELECT invoice_no, count(*) AS n_recovered, sum(credit) AS recovered_total
    FROM recover_entries
    GROUP BY invoice_no
)
JOIN (
    SELECT invoice_no, count(payment) AS n_payments, sum(payment) AS details_total
    FROM kept_details
    GROUP BY invoice_no
) USING (invoice_no)
JOIN (
    SELECT invoice_no, count(*) AS n_links FROM direct_report_unmatched_entries GROUP BY invoice_no
) USING (invoice_no)
WHERE n_recovered > n_payments
