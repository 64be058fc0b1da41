WITH caps AS (
    SELECT DISTINCT ON (ticker_symbol) ticker_symbol, market_cap
    FROM market_caps ORDER BY call_at DESC, market_cap DESC NULLS LAST
), winners AS (
    SELECT DISTINCT ON (ticker_symbol, call_at) *,
           (price::DECIMAL(24, 6) * 1000000)::HUGEINT * market_cap::HUGEINT AS top,
           (SELECT nullif(sum(market_cap::HUGEINT), 0) * 10000 FROM caps) AS bottom
    FROM {parsed_quotes} JOIN caps USING (ticker_symbol)
    ORDER BY loaded_at DESC, price DESC NULLS LAST, volume DESC NULLS LAST
)
SELECT ticker_symbol, call_at, loaded_at, price, volume::VARCHAR::DOUBLE AS total_volume,
       market_cap, sign(top) * ((2 * abs(top) + bottom) // (2 * bottom)) / 100 AS stock_index
FROM winners
