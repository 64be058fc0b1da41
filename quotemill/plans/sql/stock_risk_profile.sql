WITH closes AS (
    SELECT ticker_symbol, trade_date, close_price FROM {daily_bars} WHERE isodow(trade_date) < 6
), daily AS (
    SELECT c.ticker_symbol, c.trade_date, c.close_price / b.close_price - 1 AS own,
           (SELECT 1 - c.close_price / max(e.close_price) FROM closes e
            WHERE e.ticker_symbol = c.ticker_symbol AND e.trade_date <= c.trade_date) AS drawdown
    FROM closes c LEFT JOIN closes b ON b.ticker_symbol = c.ticker_symbol
     AND b.trade_date = c.trade_date - if(isodow(c.trade_date) = 1, 3, 1)
), markets AS (
    SELECT trade_date, weighted_avg(own, market_cap) AS market
    FROM daily JOIN market_caps USING (ticker_symbol)
    WHERE market_cap > 0 AND own IS NOT NULL GROUP BY ALL
)
SELECT ticker_symbol, count(own) AS return_days, stddev_samp(own) AS volatility,
       CASE WHEN max(market + 0 * own) - min(market + 0 * own) > 0.000001
            THEN regr_slope(own, market) END AS beta,
       max(drawdown) AS max_drawdown
FROM daily LEFT JOIN markets USING (trade_date) GROUP BY ALL
