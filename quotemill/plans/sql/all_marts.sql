-- The rows of all fifteen leaderboards, for both default as-of dates.
WITH marts AS (
    SELECT *, 'val_' || period AS mart, stock_value_rank AS mart_rank, avg_index AS measure
    FROM {mean_rankings}
    UNION ALL BY NAME
    SELECT *, 'vol_' || period AS mart, stock_volume_rank AS mart_rank, avg_volume AS measure
    FROM {mean_rankings}
    UNION ALL BY NAME
    SELECT * EXCLUDE (month), 'chg_' || period AS mart, price_change_rank AS mart_rank,
           pcnt_change AS measure
    FROM {change_rankings}
)
SELECT as_of, mart, mart_rank, ticker_symbol, stock_name, industry, measure FROM marts
