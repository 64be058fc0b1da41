WITH means AS (
    SELECT call_at::DATE AS date, ticker_symbol, stock_name, industry,
           ((sum(hundredths) + 50 * count(hundredths)) // (100 * count(hundredths)))::DOUBLE
               AS avg_index,
           ((sum(millionths) + 500000 * count(millionths)) // (1000000 * count(millionths)))::DOUBLE
               AS avg_volume
    FROM {staged_quotes} GROUP BY ALL
)
SELECT date, ticker_symbol, stock_name, industry, avg_index,
       dense_rank() OVER (each_date ORDER BY avg_index DESC NULLS LAST) AS stock_value_rank,
       avg_volume,
       dense_rank() OVER (each_date ORDER BY avg_volume DESC NULLS LAST) AS stock_volume_rank
FROM means
WINDOW each_date AS (PARTITION BY date)
