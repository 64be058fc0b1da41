WITH quotes AS (
    SELECT *, (price::DECIMAL(24, 6) * 1000000)::HUGEINT AS exact FROM {period_quotes}
), spans AS (
    SELECT as_of, period, ticker_symbol, stock_name, industry,
           unnest([min(call_at), max(call_at)]) AS call_at, unnest([true, false]) AS is_start
    FROM quotes GROUP BY as_of, period, ticker_symbol, stock_name, industry
), priced AS (
    SELECT spans.*, price, exact
    FROM spans JOIN quotes USING (as_of, period, ticker_symbol, call_at)
), moves AS (
    SELECT as_of, period, ticker_symbol, s.stock_name, s.industry, s.call_at::DATE AS date,
           s.price AS starting_price, e.price AS ending_price, e.exact - s.exact AS gain,
           sign(gain) * ((abs(gain) + 5000) // 10000) / 100 AS point_change,
           sign(gain) * ((2000 * abs(gain) + abs(s.exact)) // nullif(2 * s.exact, 0)) / 10
               AS pcnt_change
    FROM priced s JOIN priced e USING (as_of, period, ticker_symbol)
    WHERE s.is_start AND NOT e.is_start
)
SELECT *, year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month,
       strftime(date, '%U')::INT AS week,
       dense_rank() OVER (PARTITION BY as_of, period ORDER BY pcnt_change DESC NULLS LAST)
           AS price_change_rank
FROM moves
