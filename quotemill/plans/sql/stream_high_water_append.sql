SELECT call_at, aprx_datetime, loaded_at, ticker_symbol, price, market_cap, stock_index
FROM {staged_quotes} JOIN {load_marks} USING (loaded_at)
WHERE mark IS NULL OR call_at > mark
