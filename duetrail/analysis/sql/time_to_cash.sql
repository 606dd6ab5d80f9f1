-- Per account, the Kaplan-Meier curve of the days from taking paper in to cashing it.
WITH lines AS (
    SELECT * FROM ledger WHERE payment_ref IS NOT NULL AND paid_at IS NOT NULL
), intakes AS (
    SELECT payment_ref, account_name, paid_at::DATE AS taken_on
    FROM lines
    WHERE coalesce(credit, 0) = 0
    QUALIFY row_number() OVER (PARTITION BY payment_ref ORDER BY paid_at, src_row) = 1
), cashings AS (
    SELECT *, (
        SELECT min(paid_at::DATE) FROM lines
        WHERE lines.payment_ref = intakes.payment_ref AND credit > 0 AND paid_at::DATE >= taken_on
    ) AS cashed_on
    FROM intakes
), counts AS (
    SELECT account_name,
           (coalesce(cashed_on, (SELECT max(paid_at::DATE) FROM lines)) - taken_on)::INT AS wait_days,
           count(cashed_on) AS n_cashed, count(*) - count(cashed_on) AS n_pending
    FROM cashings
    GROUP BY 1, 2
), waiting AS (
    SELECT account_name, wait_days,
           (sum(n_cashed + n_pending) OVER (PARTITION BY account_name ORDER BY wait_days DESC))::BIGINT
               AS n_waiting,
           n_cashed, n_pending
    FROM counts
)
SELECT *, product((n_waiting - n_cashed) / n_waiting)
              OVER (PARTITION BY account_name ORDER BY wait_days) AS uncashed_share
FROM waiting
