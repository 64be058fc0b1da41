WITH quotes AS (
    SELECT *, coalesce(right(total_vol, 1) IN ('K', 'M'), false) AS scaled,
           row_number() OVER (PARTITION BY ticker_symbol, call_at ORDER BY loaded_at) AS arrival
    FROM {parsed_quotes}
)
SELECT loaded_at::DATE AS load_date, count(*) AS quote_count,
       count(*) FILTER (coalesce(price, 0) <= 0) AS no_price,
       count(*) FILTER (scaled AND volume IS NULL) AS malformed_volume,
       count(*) FILTER (NOT scaled) AS unscaled_volume,
       count(*) FILTER (coalesce(hq_location, '') NOT LIKE '%, %') AS bad_location,
       count(*) FILTER (isodow(call_at) > 5 OR call_at::TIME < '09:30:00'
                        OR call_at::TIME >= '16:30:00') AS after_hours,
       count(*) FILTER (arrival > 1) AS repeated
FROM quotes GROUP BY ALL
