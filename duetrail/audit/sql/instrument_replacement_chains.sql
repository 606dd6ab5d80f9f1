-- Each replaced reference, walked one replacement at a time.
-- uses: kept_ledger
WITH RECURSIVE replaced AS (
    SELECT a.payment_ref, arg_max(b.payment_ref, b.src_row) AS next_ref
    FROM kept_ledger a JOIN kept_ledger b USING (entry_id)
    WHERE a.credit < 0 AND coalesce(b.credit, 0) = 0 AND a.payment_ref <> b.payment_ref
    GROUP BY a.payment_ref
), walks AS (
    SELECT payment_ref, next_ref AS final_ref, [payment_ref] AS passed FROM replaced
    UNION ALL
    SELECT w.payment_ref, r.next_ref, w.passed || [w.final_ref]
    FROM walks w JOIN replaced r ON r.payment_ref = w.final_ref
    WHERE NOT list_contains(w.passed, w.final_ref)
)
SELECT payment_ref, next_ref, final_ref, len(passed) AS n_steps,
    (SELECT sum(coalesce(credit, 0)) FROM ledger l WHERE l.payment_ref = final_ref) AS final_credit,
    final_ref IS NULL AS looped
FROM replaced LEFT JOIN (
    SELECT * FROM walks WHERE final_ref NOT IN (SELECT payment_ref FROM replaced)
) USING (payment_ref)
