SELECT stock_volume_rank, year, quarter, month, week, ticker_symbol, stock_name, industry,
       avg_volume
FROM {mean_rankings}
WHERE as_of = '2025-12-18' AND period = 'this_week'
ORDER BY stock_volume_rank
