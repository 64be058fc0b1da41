-- The quotes whose ticker has a cap row, each once.
SELECT * FROM {parsed_quotes} WHERE ticker_symbol IN (SELECT ticker_symbol FROM market_caps)
