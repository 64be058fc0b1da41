WITH symbols AS (SELECT DISTINCT ticker_symbol AS s FROM market_caps), compared AS (
    SELECT a.s AS symbol_a, b.s AS symbol_b,
           [i FOR i IN generate_series(1, length(a.s)) IF a.s[i] <> b.s[i]] AS places
    FROM symbols a JOIN symbols b ON length(a.s) = length(b.s) AND a.s < b.s
)
SELECT symbol_a, symbol_b, places[1]::INT AS differs_at FROM compared WHERE len(places) = 1
