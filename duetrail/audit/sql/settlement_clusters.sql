-- Receipts connected by shared invoices or references, with their cluster's totals.
-- uses: receipt_payments, kept_applications, receipt_references
WITH RECURSIVE ties AS (
    SELECT * FROM (
        SELECT receipt_no, 'invoice ' || invoice_no AS tie FROM kept_applications
        UNION SELECT receipt_no, 'instrument ' || payment_ref FROM receipt_references
    ) SEMI JOIN receipt_payments USING (receipt_no)
), reach AS (
    SELECT receipt_no, receipt_no AS reached FROM receipt_payments
    UNION
    SELECT r.receipt_no, b.receipt_no
    FROM reach r JOIN ties a ON a.receipt_no = r.reached JOIN ties b ON b.tie = a.tie
), members AS (
    SELECT receipt_no, min(reached) AS cluster_id FROM reach GROUP BY receipt_no
), invoices AS (
    SELECT cluster_id, count(DISTINCT invoice_no) AS n_invoices
    FROM members LEFT JOIN kept_applications USING (receipt_no)
    GROUP BY cluster_id
), credits AS (
    SELECT cluster_id, sum(credit) AS credit
    FROM (
        SELECT DISTINCT cluster_id, payment_ref
        FROM members JOIN receipt_references USING (receipt_no)
    )
    JOIN ledger USING (payment_ref)
    GROUP BY cluster_id
)
SELECT receipt_no, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS n_receipts, n_invoices,
    coalesce(sum(payment) OVER (PARTITION BY cluster_id), 0) AS cluster_payment,
    coalesce(credit, 0) AS cluster_credit
FROM members
JOIN receipt_payments USING (receipt_no)
JOIN invoices USING (cluster_id)
LEFT JOIN credits USING (cluster_id)
