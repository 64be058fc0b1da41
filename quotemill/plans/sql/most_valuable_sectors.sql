WITH tickers AS (
    SELECT period, sector,
           (2 * sum(hundredths) + count(hundredths)) // (2 * count(hundredths)) AS mean
    FROM {period_quotes}
    WHERE as_of = '2025-12-18' AND hundredths IS NOT NULL
    GROUP BY period, sector, ticker_symbol
)
SELECT period, dense_rank() OVER (PARTITION BY period ORDER BY sum(mean) DESC) AS sector_value_rank,
       sector, sum(mean) / 100 AS sector_index
FROM tickers GROUP BY period, sector
QUALIFY sector_value_rank <= 25
