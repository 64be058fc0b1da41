-- The raw quotes that each run yields.
WITH replies AS (SELECT *, try_cast(body AS JSON) AS reply FROM quote_replies)
SELECT run_id, date_trunc('second', called_at) AS call_at, ticker_symbol, stock_name, sector,
       industry, hq_location,
       CASE WHEN json_type(reply, '$.total_vol') = 'VARCHAR'
            THEN reply ->> 'total_vol' END AS total_vol,
       CASE WHEN json_type(reply, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (reply ->> 'price')::DOUBLE END AS price,
       CASE WHEN json_type(reply, '$.change_point') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (reply ->> 'change_point')::DOUBLE END AS change_point,
       CASE WHEN json_type(reply, '$.change_percentage') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (reply ->> 'change_percentage')::DOUBLE END AS change_percentage
FROM replies
JOIN {constituents_from_html} USING (run_id, ticker_symbol)
JOIN list_pages USING (run_id)
WHERE started_at::TIME < '16:30:00' AND json_type(reply) = 'OBJECT'
