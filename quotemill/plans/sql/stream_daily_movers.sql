WITH ends AS (
    SELECT call_at::DATE AS trade_date, ticker_symbol,
           first(price ORDER BY call_at, price) AS starting_price,
           last(price ORDER BY call_at, price) AS ending_price
    FROM {member_quotes} WHERE price > 0 GROUP BY ALL
), moves AS (
    SELECT *, (starting_price::DECIMAL(24, 6) * 1000000)::HUGEINT AS base,
           (ending_price::DECIMAL(24, 6) * 1000000)::HUGEINT - base AS gain,
           sign(gain) * ((2000 * abs(gain) + base) // (2 * base)) / 10 AS pcnt_change
    FROM ends
)
SELECT trade_date,
       dense_rank() OVER (PARTITION BY trade_date ORDER BY pcnt_change DESC) AS price_change_rank,
       ticker_symbol, starting_price, ending_price, pcnt_change
FROM moves
QUALIFY price_change_rank <= 25
