SELECT period, stock_volume_rank, ticker_symbol, stock_name, industry, avg_volume
FROM {mean_rankings}
WHERE as_of = '2025-12-18' AND avg_volume IS NOT NULL AND stock_volume_rank <= 25
