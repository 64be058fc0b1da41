-- Each stock's mean index and volume per period, rounded in integer arithmetic.
SELECT as_of, period, ticker_symbol, stock_name, industry, max(call_at)::DATE AS date,
       year(date)::INT AS year, quarter(date)::INT AS quarter, monthname(date) AS month,
       strftime(date, '%U')::INT AS week,
       (2 * sum(hundredths) + count(hundredths)) // (2 * count(hundredths)) / 100 AS fine_index,
       (sum(hundredths) + 50 * count(hundredths)) // (100 * count(hundredths)) AS whole_index,
       if(period = 'today', whole_index::DOUBLE, fine_index) AS avg_index,
       ((sum(millionths) + 500000 * count(millionths)) // (1000000 * count(millionths)))::DOUBLE
           AS avg_volume
FROM {period_quotes}
GROUP BY as_of, period, ticker_symbol, stock_name, industry
