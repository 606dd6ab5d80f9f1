-- The lines that own the cents at the midpoints of 200 equal stretches.
WITH lines AS (
    SELECT *, (credit::DECIMAL(38, 2) * 100)::HUGEINT AS cents,
        sum(cents) OVER (ORDER BY src_row) AS last_cent
    FROM ledger
    WHERE credit > 0
), points AS (
    SELECT ((2 * i - 1) * (SELECT sum(cents) FROM lines) + 399) // 400 AS cent
    FROM range(1, 201) AS numbers(i)
)
SELECT src_row, account_name, payment_ref, paid_at, credit, count(*)::INTEGER AS n_hits
FROM lines JOIN points ON cent > last_cent - cents AND cent <= last_cent
GROUP BY ALL
