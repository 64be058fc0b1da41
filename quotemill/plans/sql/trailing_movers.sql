WITH ends AS (
    SELECT span, ticker_symbol, first(price ORDER BY call_at, price) AS starting_price,
           last(price ORDER BY call_at, price) AS ending_price
    FROM {member_quotes},
         (VALUES ('24h', INTERVAL 24 HOUR), ('1w', INTERVAL 7 DAY), ('1m', INTERVAL 1 MONTH),
                 ('1q', INTERVAL 3 MONTH), ('1y', INTERVAL 12 MONTH)) spans(span, length)
    WHERE price > 0 AND call_at <= TIMESTAMP '2025-12-18 16:30:00'
      AND call_at > TIMESTAMP '2025-12-18 16:30:00' - length
    GROUP BY span, ticker_symbol
), moves AS (
    SELECT *, (starting_price::DECIMAL(24, 6) * 1000000)::HUGEINT AS base,
           (ending_price::DECIMAL(24, 6) * 1000000)::HUGEINT - base AS gain,
           sign(gain) * ((2000 * abs(gain) + base) // (2 * base)) / 10 AS pcnt_change
    FROM ends
)
SELECT span, ticker_symbol, starting_price, ending_price, pcnt_change,
       dense_rank() OVER (PARTITION BY span ORDER BY pcnt_change DESC) AS rise_rank,
       dense_rank() OVER (PARTITION BY span ORDER BY pcnt_change) AS fall_rank
FROM moves
