-- Each credit line shared among its distinct invoices.
-- uses: traced_credits, invoice_rollup
WITH pairs AS (
    SELECT DISTINCT credit_row, invoice_no, paid_at,
        (credit::DECIMAL(38, 2) * 100)::BIGINT AS cents
    FROM traced_credits
    WHERE credit IS NOT NULL
), shares AS (
    SELECT invoice_no, paid_at, (
        cents // count(*) OVER line
        + if(invoice_no = min(invoice_no) OVER line, cents % count(*) OVER line, 0)
    )::DECIMAL(38, 0) * 0.01 AS portion
    FROM pairs
    WINDOW line AS (PARTITION BY credit_row)
)
SELECT invoice_no, invoiced_at, count(*) AS n_credits, sum(portion) AS collected,
    coalesce(
        sum(portion * ((paid_at - (invoiced_at - invoiced_at::DATE))::DATE - invoiced_at::DATE)), 0
    )::DOUBLE / nullif(sum(portion), 0) AS days_outstanding
FROM shares JOIN invoice_rollup USING (invoice_no)
GROUP BY ALL
