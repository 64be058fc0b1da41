-- History is staged with the first caps, and the replies' quotes with the refreshed ones.
WITH fresh AS MATERIALIZED (SELECT *, NULL::TIMESTAMP AS loaded_at FROM {ingest_quotes}),
swept AS MATERIALIZED (
    WITH market_caps AS (FROM main.market_caps LIMIT 0) FROM {refresh_market_caps}
), staged AS (
    SELECT ticker_symbol, aprx_datetime, count(*) AS staged_rows, max(stock_index) AS max_index
    FROM (
        FROM {staged_quotes}
        UNION ALL
        (WITH raw_quotes AS (FROM fresh), market_caps AS (
            FROM swept UNION ALL BY NAME FROM main.market_caps WHERE NOT EXISTS (FROM swept)
        ) FROM {staged_quotes})
    )
    GROUP BY ALL
), slots AS (
    WITH raw_quotes AS (FROM main.raw_quotes UNION ALL BY NAME FROM fresh)
    SELECT ticker_symbol, slot AS aprx_datetime, count(*) AS raw_rows,
           first(price ORDER BY call_at, price) FILTER (price > 0) AS open_price,
           last(price ORDER BY call_at, price) FILTER (price > 0) AS close_price,
           count(*) FILTER (coalesce(price, 0) <= 0) + count(*) FILTER (volume IS NULL)
           + count(*) FILTER (coalesce(hq_location, '') NOT LIKE '%, %')
           + count(*) FILTER (isodow(call_at) > 5 OR call_at::TIME < '09:30:00'
                              OR call_at::TIME >= '16:30:00')
           + count(*) - count(DISTINCT call_at) AS faults
    FROM {parsed_quotes} GROUP BY ALL
)
SELECT ticker_symbol, aprx_datetime, raw_rows, coalesce(staged_rows, 0) AS staged_rows, max_index,
       open_price, close_price, faults
FROM slots LEFT JOIN staged USING (ticker_symbol, aprx_datetime)
