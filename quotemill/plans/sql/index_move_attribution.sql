WITH weights AS (
    SELECT ticker_symbol,
           sum(market_cap) / (SELECT nullif(sum(market_cap), 0) FROM market_caps) AS weight
    FROM market_caps GROUP BY ticker_symbol
), closes AS (
    SELECT ticker_symbol, call_at::DATE AS trade_date, sector, price, weight
    FROM raw_quotes JOIN weights USING (ticker_symbol)
    WHERE price > 0 AND weight IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker_symbol, trade_date
                               ORDER BY call_at DESC, price DESC, sector DESC NULLS LAST) = 1
), moves AS (
    SELECT *, price - lag(price) OVER (PARTITION BY ticker_symbol ORDER BY trade_date) AS step
    FROM closes
)
SELECT trade_date, sector, count(*) FILTER (step > 0) AS risers,
       count(*) FILTER (step < 0) AS fallers, count(*) FILTER (step = 0) AS unchanged,
       count(*) FILTER (step IS NULL) AS entrants,
       sum(if(step > 0, weight * step, 0)) AS points_gained,
       sum(if(step < 0, weight * -step, 0)) AS points_lost,
       sum(if(step IS NULL, weight * price, 0)) AS points_entered
FROM moves GROUP BY ALL
