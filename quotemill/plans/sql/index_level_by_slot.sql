WITH weights AS (
    SELECT ticker_symbol,
           sum(market_cap) / (SELECT nullif(sum(market_cap), 0) FROM market_caps) AS weight
    FROM market_caps GROUP BY ticker_symbol
), closes AS (
    SELECT ticker_symbol, slot, weight, last(price ORDER BY call_at, price) AS price
    FROM {parsed_quotes} JOIN weights USING (ticker_symbol)
    WHERE price > 0 AND weight IS NOT NULL GROUP BY ALL
), grid AS (
    FROM (SELECT DISTINCT slot FROM closes), (SELECT DISTINCT ticker_symbol FROM closes)
)
SELECT g.slot AS aprx_datetime, sum(weight * price) AS index_level, count(*) AS tickers_priced,
       count(*) FILTER (c.slot = g.slot) AS tickers_quoted
FROM grid g ASOF JOIN closes c ON g.ticker_symbol = c.ticker_symbol AND g.slot >= c.slot
GROUP BY g.slot
