SELECT ticker_symbol, slot AS aprx_datetime,
       first(price ORDER BY call_at, price) AS open_price, max(price) AS high_price,
       min(price) AS low_price, last(price ORDER BY call_at, price) AS close_price,
       max(volume)::DOUBLE AS max_volume, count(*) AS quote_count
FROM {parsed_quotes} WHERE price > 0 GROUP BY ALL
