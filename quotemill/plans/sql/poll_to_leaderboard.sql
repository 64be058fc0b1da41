WITH history AS {staged_quotes}, caps AS {refresh_market_caps}, increment AS (
    SELECT q.*, (price::DECIMAL(24, 6) * 1000000)::HUGEINT * market_cap::HUGEINT AS top,
           (SELECT nullif(sum(market_cap::HUGEINT), 0) * 10000 FROM caps) AS bottom
    FROM (FROM raw_quotes UNION ALL BY NAME FROM {ingest_quotes}) q JOIN caps USING (ticker_symbol)
    WHERE q.call_at > (SELECT coalesce(max(call_at), '-infinity') FROM history)
), means AS (
    SELECT 2026 AS year, ticker_symbol, stock_name, industry,
           (2 * sum(hundredths) + count(hundredths)) // (2 * count(hundredths)) / 100 AS avg_index
    FROM (FROM history UNION ALL BY NAME
          SELECT *, (2 * top + bottom) // (2 * bottom) AS hundredths FROM increment)
    WHERE year(call_at) = 2026
    GROUP BY ticker_symbol, stock_name, industry
)
SELECT dense_rank() OVER (ORDER BY avg_index DESC NULLS LAST) AS stock_value_rank, * FROM means
