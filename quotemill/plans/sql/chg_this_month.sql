SELECT price_change_rank, year, quarter, month, ticker_symbol, stock_name, industry,
       starting_price, ending_price, point_change, pcnt_change
FROM {change_rankings}
WHERE as_of = '2025-12-18' AND period = 'this_month'
ORDER BY price_change_rank
