-- Loose rows whose last digits are those of an unlinked receipt.
-- uses: prepare_sources, receipt_payments
WITH labelled AS (
    SELECT source, src_row, receipt_no, receipt_label
    FROM (
        SELECT 'applications' AS source, src_row, receipt_label FROM applications
        UNION ALL SELECT 'receivables', src_row, receipt_label FROM receivables
    )
    JOIN prepare_sources USING (source, src_row)
), loose AS (
    SELECT *, regexp_extract_all(receipt_label, '[0-9]+')[-1] AS digits
    FROM labelled ANTI JOIN receipt_payments USING (receipt_no)
    WHERE regexp_matches(receipt_label, '[Rr][Ee][Cc]')
)
SELECT l.source, l.src_row, r.receipt_no, l.receipt_label
FROM loose l
JOIN receipt_payments r ON ltrim(r.receipt_no, '0') = ltrim(l.digits, '0')
ANTI JOIN labelled linked ON linked.source = l.source AND linked.receipt_no = r.receipt_no
