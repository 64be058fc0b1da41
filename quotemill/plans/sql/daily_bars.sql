SELECT ticker_symbol, call_at::DATE AS trade_date,
       first(price ORDER BY call_at, price) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY call_at, price) AS close_price,
       max(volume)::DOUBLE AS day_volume, count(*) AS quote_count,
       lag(close_price) OVER (PARTITION BY ticker_symbol ORDER BY trade_date) AS previous_close,
       close_price / previous_close AS close_ratio
FROM {parsed_quotes} WHERE price > 0 GROUP BY ticker_symbol, trade_date
