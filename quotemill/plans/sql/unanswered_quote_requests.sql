WITH wanted AS (
    SELECT DISTINCT run_id, ticker_symbol
    FROM {constituents_from_html} JOIN list_pages USING (run_id) WHERE started_at::TIME < '16:30:00'
)
SELECT run_id, ticker_symbol, count(called_at) AS attempts
FROM wanted LEFT JOIN quote_replies USING (run_id, ticker_symbol)
GROUP BY ALL
HAVING count(*) FILTER (
    json_type(try_cast(body AS JSON), '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')) = 0
