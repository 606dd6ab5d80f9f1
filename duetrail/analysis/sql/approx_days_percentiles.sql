-- The least days value at or below which each percentage of a group's credits lies.
-- uses: direct_report_detail
SELECT overall, account_name, len(days) AS n_rows,
    days[(len(days) * 50 + 99) // 100] AS p50_days,
    days[(len(days) * 90 + 99) // 100] AS p90_days,
    days[(len(days) * 99 + 99) // 100] AS p99_days
FROM (
    SELECT grouping(account_name) = 1 AS overall, account_name,
        list_sort(list(days_to_collect)) AS days
    FROM direct_report_detail
    WHERE credit > 0 AND days_to_collect IS NOT NULL
    GROUP BY ROLLUP (account_name)
    HAVING count(*) > 0
)
