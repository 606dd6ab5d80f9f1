-- Rows with the same values as an earlier row of their export.
-- uses: export_cells
SELECT source, src_row, exported_on,
    min(src_row) OVER copies AS first_src_row, count(*) OVER copies AS n_copies
FROM (
    SELECT source, src_row::BIGINT AS src_row, exported_on::DATE AS exported_on,
        list(cell ORDER BY column_name) AS cells
    FROM export_cells
    GROUP BY ALL
)
WINDOW copies AS (PARTITION BY source, cells)
QUALIFY src_row > first_src_row
