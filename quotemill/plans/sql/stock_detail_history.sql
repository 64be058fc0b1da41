WITH counted AS (
    SELECT ticker_symbol, call_at, [stock_name, sector, industry, hq_location] AS details
    FROM raw_quotes
    QUALIFY row_number() OVER (
        PARTITION BY ticker_symbol, call_at
        ORDER BY loaded_at DESC, stock_name DESC NULLS LAST, sector DESC NULLS LAST,
                 industry DESC NULLS LAST, hq_location DESC NULLS LAST) = 1
), marked AS (
    SELECT *, details IS DISTINCT FROM
              lag(details) OVER (PARTITION BY ticker_symbol ORDER BY call_at) AS is_new
    FROM counted
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY ticker_symbol ORDER BY call_at) version_no
    FROM marked
)
SELECT ticker_symbol, version_no, details[1] AS stock_name, details[2] AS sector,
       details[3] AS industry, details[4] AS hq_location, min(call_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY ticker_symbol ORDER BY version_no) AS valid_to,
       count(*) AS call_count
FROM numbered GROUP BY ticker_symbol, version_no, details
