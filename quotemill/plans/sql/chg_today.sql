SELECT price_change_rank, date, ticker_symbol, stock_name, industry,
       starting_price, ending_price, point_change, pcnt_change
FROM {change_rankings}
WHERE as_of = '2025-12-18' AND period = 'today'
ORDER BY price_change_rank
