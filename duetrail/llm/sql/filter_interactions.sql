-- What the five usual filters remove from each source, step by step, in each of their 120 orders.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
        concat(if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest(range(1, 6))::INTEGER AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), counted AS (
    SELECT part, filter_order, step,
        count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
        count(*) FILTER (fails AND NOT is_gone) AS removed,
        count(*) FILTER (fails AND is_gone) AS redundant,
        count(*) FILTER (fails AND length(failed) = 1) AS unique_fails,
        count(*) FILTER (fails AND NOT is_gone AND is_good) AS good_lost,
        count(*) FILTER (fails AND NOT is_gone AND is_toxic) AS toxic_lost
    FROM (SELECT *, contains(failed, filter_order[step]) AS fails,
            translate(failed, left(filter_order, step - 1), '') <> failed AS is_gone
        FROM judged, steps)
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counted
