WITH replacement AS (
    SELECT replace(symbol, '-', '.') AS ticker_symbol,
           (reply ->> 'marketCap')::DOUBLE AS market_cap, called_at AS call_at
    FROM (SELECT *, try_cast(body AS JSON) AS reply FROM cap_replies)
    WHERE called_at::DATE = '2026-01-07'
      AND json_type(reply, '$.marketCap') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND NOT EXISTS (FROM market_caps c WHERE c.call_at >= '2026-01-07')
)
SELECT * FROM replacement
UNION ALL
SELECT ticker_symbol, market_cap, call_at FROM market_caps WHERE NOT EXISTS (FROM replacement)
