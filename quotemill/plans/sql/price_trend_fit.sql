WITH observations AS (
    SELECT DISTINCT ticker_symbol, price, epoch(call_at - TIMESTAMP '2025-12-18') / 86400 AS t
    FROM raw_quotes WHERE price > 0
)
SELECT ticker_symbol, count(*) AS observations, exp(regr_slope(ln(price), t)) AS daily_growth,
       exp(regr_intercept(ln(price), t) + regr_slope(ln(price), t) * max(t)) AS latest_fit
FROM observations GROUP BY ALL HAVING count(DISTINCT t) > 1
