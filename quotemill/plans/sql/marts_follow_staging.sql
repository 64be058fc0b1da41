-- Each run's leaderboards are those of a raw table that holds just the quotes staged by then.
WITH early AS MATERIALIZED (
    FROM main.raw_quotes SEMI JOIN market_caps USING (ticker_symbol)
    WHERE loaded_at < '2025-12-18 13:00:00'
), later AS MATERIALIZED (
    FROM main.raw_quotes WHERE call_at > (SELECT coalesce(max(call_at), '-infinity') FROM early)
)
SELECT * EXCLUDE (as_of)
FROM (
    (WITH raw_quotes AS (FROM early) SELECT 1 AS run_no, * FROM {all_marts})
    UNION ALL
    (WITH raw_quotes AS (FROM early UNION ALL FROM later) SELECT 2, * FROM {all_marts})
)
WHERE as_of = '2025-12-18'
