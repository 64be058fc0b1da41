WITH wanted AS (
    SELECT DISTINCT started_at::DATE AS poll_date, replace(ticker_symbol, '.', '-') AS symbol
    FROM {constituents_from_html} JOIN list_pages USING (run_id) WHERE started_at::TIME < '16:30:00'
)
SELECT poll_date, symbol, count(called_at) AS attempts
FROM wanted
LEFT JOIN (SELECT *, called_at::DATE AS poll_date FROM cap_replies) USING (poll_date, symbol)
GROUP BY ALL
HAVING count(*) FILTER (
    json_type(try_cast(body AS JSON), '$.marketCap') IN ('DOUBLE', 'BIGINT', 'UBIGINT')) = 0
