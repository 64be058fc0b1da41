SELECT *,
       dense_rank() OVER (each_period ORDER BY avg_index DESC NULLS LAST) AS stock_value_rank,
       dense_rank() OVER (each_period ORDER BY avg_volume DESC NULLS LAST) AS stock_volume_rank
FROM {stock_means}
WINDOW each_period AS (PARTITION BY as_of, period)
