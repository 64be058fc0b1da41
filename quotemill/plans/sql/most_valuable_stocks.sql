SELECT period, dense_rank() OVER (PARTITION BY period ORDER BY fine_index DESC) AS stock_value_rank,
       ticker_symbol, stock_name, industry, fine_index AS avg_index
FROM {stock_means}
WHERE as_of = '2025-12-18' AND fine_index IS NOT NULL
QUALIFY stock_value_rank <= 25
