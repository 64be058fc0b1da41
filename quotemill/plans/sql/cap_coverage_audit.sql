SELECT ticker_symbol, coalesce(quotes, 0) AS quote_count, coalesce(caps, 0) AS cap_rows,
       quote_count * cap_rows AS staged_rows,
       cap / (SELECT nullif(sum(market_cap), 0) FROM market_caps) AS cap_share,
       CASE WHEN caps IS NULL THEN 'no_cap' WHEN quotes IS NULL THEN 'no_quotes'
            WHEN caps > 1 THEN 'repeated_cap' WHEN cap IS NULL THEN 'null_cap'
            ELSE 'ok' END AS status
FROM (SELECT ticker_symbol, count(*) AS quotes FROM raw_quotes GROUP BY ALL)
FULL JOIN (
    SELECT ticker_symbol, count(*) AS caps, sum(market_cap) AS cap FROM market_caps GROUP BY ALL
) USING (ticker_symbol)
