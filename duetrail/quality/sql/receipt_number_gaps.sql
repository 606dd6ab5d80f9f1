-- Runs of numbers missing between the printed numbers of the receipts.
-- uses: prepare_sources
WITH numbers AS (
    SELECT DISTINCT source = 'receipts' AS listed, try_cast(receipt_no AS BIGINT) AS number
    FROM prepare_sources
    WHERE source <> 'receipt_details' AND regexp_full_match(receipt_no, '[0-9]{8}')
), gaps AS (
    SELECT number + 1 AS gap_start, lead(number) OVER (ORDER BY number) - 1 AS gap_end
    FROM numbers
    WHERE listed
    QUALIFY gap_end >= gap_start
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS n_missing, count(number) AS n_cited
FROM gaps LEFT JOIN numbers ON number BETWEEN gap_start AND gap_end
GROUP BY ALL
