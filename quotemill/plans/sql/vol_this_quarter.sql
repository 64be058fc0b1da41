SELECT stock_volume_rank, year, quarter, ticker_symbol, stock_name, industry,
       avg_volume
FROM {mean_rankings}
WHERE as_of = '2025-12-18' AND period = 'this_quarter'
ORDER BY stock_volume_rank
